WITH p AS (SELECT DISTINCT * FROM property_records WHERE prop_id IS NOT NULL),
places AS (SELECT postal_code, min(place_name) AS postal_city FROM postal_codes WHERE fsa_province = 12
           GROUP BY postal_code),
j AS (SELECT p.prop_id, p.postal, pl.postal_city, substr(p.postal, 1, 3) AS pf
      FROM p LEFT JOIN places pl ON replace(p.postal, ' ', '') = pl.postal_code)
SELECT prop_id, postal, postal_city,
       CASE WHEN pf IN ('B3H', 'B3J', 'B3K', 'B3L') THEN 'Halifax Peninsula'
            WHEN contains(postal_city, 'Halifax') THEN 'Halifax, Off Peninsula'
            WHEN contains(postal_city, 'Dartmouth') THEN 'Dartmouth'
            WHEN pf IN ('B2V', 'B2W', 'B2X', 'B2Y', 'B2Z') OR (pf >= 'B3A' AND pf <= 'B3Z' AND length(pf) = 3)
                 OR pf IN ('B4A', 'B4B', 'B4C', 'B4D', 'B4E', 'B4F', 'B4G') THEN 'HRM, Other'
            ELSE 'Rest of Province' END AS loc_bin,
       CASE pf WHEN 'B3H' THEN 'South End' WHEN 'B3J' THEN 'Downtown' WHEN 'B3K' THEN 'North End'
               WHEN 'B3L' THEN 'West End' END AS peninsula
FROM j
