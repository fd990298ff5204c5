WITH a AS (
    SELECT DISTINCT address FROM property_records WHERE address IS NOT NULL
    AND address NOT IN (SELECT address FROM geocodes WHERE address IS NOT NULL)),
s1 AS (SELECT address, regexp_replace(address, '^Unit [0-9]+ ', '') AS q FROM a),
s2 AS (SELECT address, regexp_replace(q, '^[0-9]+-', '') AS q FROM s1),
s3 AS (SELECT address, regexp_replace(q, '^Lot ', '') AS q FROM s2),
s4 AS (SELECT address, regexp_replace(q, ', Nova Scotia - For Sale \$[0-9]+,[0-9]+', '', 'g') AS q FROM s3),
s5 AS (SELECT address, regexp_replace(q, '[/<>]', '', 'g') AS q FROM s4)
SELECT address, CASE WHEN q LIKE '%NS, Canada%' THEN q ELSE q || ', NS, Canada' END AS query FROM s5
