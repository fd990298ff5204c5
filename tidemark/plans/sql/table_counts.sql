SELECT 'property_records' AS table_name, count(*) AS row_count FROM property_records
UNION ALL SELECT 'listing_updates', count(*) FROM listing_updates
UNION ALL SELECT 'geocodes', count(*) FROM geocodes
UNION ALL SELECT 'postal_codes', count(*) FROM postal_codes
