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
one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY datetime, mls_no ORDER BY update_id, prop_id) AS rn2 FROM events)
    WHERE rn2 = 1),
v AS (
    SELECT date_trunc('week', datetime)::DATE AS week,
           log10(CASE WHEN datetime::DATE - list_date < 1 THEN 1 ELSE datetime::DATE - list_date END) AS v
    FROM one
    WHERE status = 'Sold' AND datetime >= TIMESTAMP '2020-04-06 00:00:00' AND price BETWEEN 100000 AND 1000000
      AND list_date IS NOT NULL),
s AS (
    SELECT week, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
           quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY week)
SELECT s.week, s.n,
       pow(10, min(v.v) FILTER (WHERE v.v >= s.q1 - 1.5 * (s.q3 - s.q1))) AS lower_days,
       pow(10, s.q1) AS q1_days, pow(10, s.med) AS median_days, pow(10, s.q3) AS q3_days,
       pow(10, max(v.v) FILTER (WHERE v.v <= s.q3 + 1.5 * (s.q3 - s.q1))) AS upper_days
FROM s JOIN v ON s.week = v.week
GROUP BY s.week, s.n, s.q1, s.med, s.q3
