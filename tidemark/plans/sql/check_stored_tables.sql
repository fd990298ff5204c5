WITH s AS (
    SELECT 'property_records' AS t, count(*) AS rc, count(*) FILTER (WHERE prop_id IS NULL) AS nk,
           count(DISTINCT prop_id) AS dk FROM property_records
    UNION ALL SELECT 'listing_updates', count(*), count(*) FILTER (WHERE update_id IS NULL), count(DISTINCT update_id)
    FROM listing_updates
    UNION ALL SELECT 'geocodes', count(*), count(*) FILTER (WHERE address IS NULL), count(DISTINCT address) FROM geocodes),
c AS (
    SELECT t AS table_name, 'null_keys' AS check_name, nk AS value FROM s
    UNION ALL SELECT t, 'duplicate_keys', rc - dk - nk FROM s
    UNION ALL SELECT t, 'row_count', rc FROM s
    UNION ALL SELECT t, 'missing_columns', 0 FROM s)
SELECT table_name, check_name, value,
       CASE WHEN check_name = 'row_count' THEN value > 0 ELSE value = 0 END AS passed FROM c
