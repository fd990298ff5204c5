SELECT substr(postal_code, 1, 3) || ' ' || substr(postal_code, 4, 3) AS postal_code, place_name, fsa_province,
       'NS' AS province, latitude AS lat, longitude AS lon
FROM postal_codes WHERE fsa_province = 12
