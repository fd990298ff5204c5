WITH places AS (SELECT DISTINCT address, postal, replace(postal, ' ', '') AS code FROM property_records),
found AS (
    SELECT address, lat, lon, row_number() OVER (
        PARTITION BY address ORDER BY osm_importance DESC NULLS LAST, lat, lon) AS place
    FROM geocodes WHERE osm_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
points AS (
    SELECT DISTINCT postal_code, latitude, longitude FROM postal_codes
    WHERE fsa_province = 12 AND latitude IS NOT NULL AND longitude IS NOT NULL),
codes AS (SELECT postal_code AS code, avg(latitude) AS lat, avg(longitude) AS lon FROM points GROUP BY ALL),
prefixes AS (SELECT left(postal_code, 3) AS prefix, avg(latitude) AS lat, avg(longitude) AS lon FROM points GROUP BY ALL),
located AS (
    SELECT p.address, p.postal, f.lat AS glat, f.lon AS glon, c.lat AS clat,
           coalesce(c.lat, x.lat) AS plat, coalesce(c.lon, x.lon) AS plon
    FROM places p
    LEFT JOIN found f ON f.address = p.address AND f.place = 1
    LEFT JOIN codes c ON c.code = p.code
    LEFT JOIN prefixes x ON x.prefix = left(p.code, 3))
SELECT address, postal, coalesce(glat, plat) AS lat, coalesce(glon, plon) AS lon,
       CASE WHEN glat IS NOT NULL THEN 'geocode' WHEN clat IS NOT NULL THEN 'postal code'
            WHEN plat IS NOT NULL THEN 'postal prefix' END AS source,
       2 * 6371 * asin(sqrt(pow(sin(radians(plat - glat) / 2), 2)
           + cos(radians(glat)) * cos(radians(plat)) * pow(sin(radians(plon - glon) / 2), 2))) AS distance_km
FROM located
