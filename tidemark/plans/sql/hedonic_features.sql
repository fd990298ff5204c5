WITH props AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY prop_id ORDER BY last_update DESC NULLS LAST, address DESC NULLS LAST,
            mls_no DESC NULLS LAST, pid DESC NULLS LAST, loc_bin DESC NULLS LAST, type DESC NULLS LAST,
            postal DESC NULLS LAST, list_date DESC NULLS LAST) AS rn
        FROM property_records WHERE prop_id IS NOT NULL) WHERE rn = 1),
geo AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY address ORDER BY (osm_id IS NOT NULL) DESC, osm_importance DESC NULLS LAST,
            lat DESC NULLS LAST, lon DESC NULLS LAST, osm_id DESC NULLS LAST, place_id DESC NULLS LAST,
            osm_type DESC NULLS LAST, osm_displayname DESC NULLS LAST) AS rn
        FROM geocodes WHERE address IS NOT NULL) WHERE rn = 1),
hist AS (
    SELECT u.update_id, u.prop_id, u.datetime::TIMESTAMP AS datetime, u.status, u.price, u.days_on_market,
           p.mls_no, p.pid, p.address, p.unit, p.loc_bin, p.type, p.list_date, p.sqft_mla, p.sqft_tla,
           p.postal_first, p.assessment, p.assessment_year, g.lat, g.lon, p.style, p.bathrooms,
           p.building_age, p.parcel_size, p.waterfront
    FROM listing_updates u
    LEFT JOIN props p ON u.prop_id = p.prop_id
    LEFT JOIN geo g ON p.address = g.address),
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY pid, status, price ORDER BY datetime, update_id) AS rn
        FROM hist WHERE price IS NOT NULL AND sqft_mla IS NOT NULL AND sqft_tla IS NOT NULL)
    WHERE rn = 1),
c AS (
    SELECT *,
           CASE WHEN style = 'Condo Apartment' THEN 'Apartment'
                WHEN style IN ('Townhouse', 'Condo Townhouse', 'Semi-Detached') THEN 'Shared Wall'
                ELSE 'Detached' END AS style_bin
    FROM firsts
    WHERE type IN ('Single Family', 'Condominium') AND price < 750000
      AND loc_bin IS NOT NULL AND loc_bin <> 'Rest of Province'),
features AS (
    SELECT update_id, pid, status, price,
           CASE WHEN loc_bin = 'Halifax Peninsula' THEN
                CASE postal_first WHEN 'B3H' THEN 'South End' WHEN 'B3J' THEN 'Downtown'
                                  WHEN 'B3K' THEN 'North End' WHEN 'B3L' THEN 'West End' END
                ELSE loc_bin END AS model_loc,
           CASE WHEN sqft_mla = 0 THEN sqft_tla::DOUBLE WHEN sqft_tla = 0 THEN sqft_mla::DOUBLE
                ELSE greatest(0.0, 0.5 * sqft_mla + 0.5 * sqft_tla - 750) END AS sqft_dummy,
           style_bin, style_bin = 'Apartment' AS is_condo,
           CASE WHEN type = 'Condominium' AND regexp_full_match(coalesce(unit, ''), '[0-9]+')
                     AND unit::BIGINT >= 100 THEN (unit::BIGINT // 100)::INTEGER ELSE 0 END AS floor,
           CASE WHEN style_bin = 'Apartment' THEN 0.0 ELSE parcel_size END AS parcel,
           bathrooms,
           coalesce(building_age::DOUBLE, avg(building_age) OVER ()) AS building_age,
           coalesce(contains(waterfront, 'Access:'), false) AS waterfront_access,
           mls_no, datetime
    FROM c)
SELECT update_id, pid, status, price, model_loc, sqft_dummy, style_bin, is_condo, floor, parcel, bathrooms,
       building_age, waterfront_access
FROM features
