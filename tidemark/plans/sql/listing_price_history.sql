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
events AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prop_id, status, price ORDER BY datetime, update_id) AS rn
        FROM hist
        WHERE loc_bin IS NOT NULL AND loc_bin <> 'Rest of Province' AND type IS NOT NULL AND status IS NOT NULL)
    WHERE rn = 1),
steps AS (
    SELECT *, row_number() OVER (
        PARTITION BY pid ORDER BY datetime, update_id, prop_id, status, price NULLS LAST) AS step
    FROM events WHERE pid IS NOT NULL),
asked AS (
    SELECT pid, min(step) AS step, arg_min(price, step) AS price
    FROM steps WHERE status = 'For Sale' AND price IS NOT NULL GROUP BY pid)
SELECT s.pid, s.step, s.prop_id, s.update_id, s.datetime, s.status, s.price,
       CASE WHEN s.step >= a.step THEN (s.price - a.price)::DOUBLE / nullif(a.price, 0) END AS change
FROM steps s LEFT JOIN asked a USING (pid)
