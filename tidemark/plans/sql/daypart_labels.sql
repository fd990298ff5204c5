SELECT datetime,
       CASE WHEN hour(datetime) <= 6 THEN 'very early in the morning'
            WHEN hour(datetime) <= 12 THEN 'in the morning'
            WHEN hour(datetime) <= 16 THEN 'in the afternoon'
            WHEN hour(datetime) <= 21 THEN 'in the evening'
            ELSE 'late in the evening' END || ' on ' || strftime(datetime, '%A %B %-d, %Y') AS label
FROM (SELECT DISTINCT datetime::TIMESTAMP AS datetime FROM listing_updates)
