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
           p.postal_first, p.assessment, p.assessment_year, g.lat, g.lon
    FROM listing_updates u
    LEFT JOIN props p ON u.prop_id = p.prop_id
    LEFT JOIN geo g ON p.address = g.address),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pid, status, price ORDER BY datetime, update_id) AS rn
        FROM hist
        WHERE type IN ('Single Family', 'Condominium') AND price < 1000000
          AND (sqft_mla IS NOT NULL OR sqft_tla IS NOT NULL)
          AND loc_bin IS NOT NULL AND loc_bin <> 'Rest of Province') WHERE rn = 1),
cohort AS (
    SELECT *, price / nullif(sqft, 0) AS rate,
           CASE WHEN loc_bin = 'Halifax Peninsula' THEN
                CASE postal_first WHEN 'B3H' THEN 'South End' WHEN 'B3J' THEN 'Downtown'
                                  WHEN 'B3K' THEN 'North End' WHEN 'B3L' THEN 'West End' END
                ELSE loc_bin END AS model_loc
    FROM (SELECT *, coalesce((sqft_mla + sqft_tla) / 2.0, sqft_mla, sqft_tla)::DOUBLE AS sqft FROM c))
SELECT 'postal_first' AS level, postal_first AS area_key, avg(rate) AS mean_rate, count(*) AS n
FROM cohort WHERE status = 'Sold' AND rate IS NOT NULL GROUP BY postal_first
UNION ALL
SELECT 'loc_bin', model_loc, avg(rate), count(*) FROM cohort WHERE status = 'Sold' AND rate IS NOT NULL
GROUP BY model_loc
