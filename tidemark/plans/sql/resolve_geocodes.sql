WITH a AS (SELECT DISTINCT address FROM property_records WHERE address IS NOT NULL),
s1 AS (SELECT address, regexp_replace(address, '^Unit [0-9]+ ', '') AS q FROM a),
s2 AS (SELECT address, regexp_replace(q, '^[0-9]+-', '') AS q FROM s1),
s3 AS (SELECT address, regexp_replace(q, '^Lot ', '') AS q FROM s2),
s4 AS (SELECT address, regexp_replace(q, ', Nova Scotia - For Sale \$[0-9]+,[0-9]+', '', 'g') AS q FROM s3),
s5 AS (SELECT address, regexp_replace(q, '[/<>]', '', 'g') AS q FROM s4),
qa AS (SELECT address, CASE WHEN q LIKE '%NS, Canada%' THEN q ELSE q || ', NS, Canada' END AS query FROM s5),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY query ORDER BY rank, osm_importance DESC NULLS LAST, lat NULLS LAST, lon NULLS LAST,
            osm_id NULLS LAST, place_id NULLS LAST, osm_type NULLS LAST, osm_displayname NULLS LAST) AS rn
        FROM gazetteer) WHERE rn = 1),
j AS (
    SELECT qa.address, b.*, (b.osm_id IS NOT NULL AND coalesce(contains(b.osm_displayname, 'Canada'), false)) AS ok
    FROM qa LEFT JOIN best b ON qa.query = b.query)
SELECT address,
       CASE WHEN ok THEN lat END AS lat, CASE WHEN ok THEN lon END AS lon, CASE WHEN ok THEN osm_id END AS osm_id,
       CASE WHEN ok THEN place_id END AS place_id, CASE WHEN ok THEN osm_type END AS osm_type,
       CASE WHEN ok THEN osm_importance END AS osm_importance,
       CASE WHEN ok THEN osm_displayname END AS osm_displayname
FROM j
