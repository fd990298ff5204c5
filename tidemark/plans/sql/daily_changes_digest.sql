WITH props AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY prop_id ORDER BY last_update DESC NULLS LAST, address DESC NULLS LAST,
            mls_no DESC NULLS LAST, pid DESC NULLS LAST, loc_bin DESC NULLS LAST, type DESC NULLS LAST,
            postal DESC NULLS LAST, list_date DESC NULLS LAST) AS rn
        FROM property_records WHERE prop_id IS NOT NULL) WHERE rn = 1),
seen AS (
    SELECT DISTINCT u.prop_id, u.update_id, u.datetime::TIMESTAMP AS datetime, u.status, u.price, p.address, p.url
    FROM listing_updates u JOIN props p USING (prop_id)
    WHERE p.loc_bin <> 'Rest of Province' AND u.datetime::TIMESTAMP <= TIMESTAMP '2020-09-07 12:00:00'),
statuses AS (
    SELECT prop_id, status, datetime, row_number() OVER (
        PARTITION BY prop_id, datetime < TIMESTAMP '2020-09-06' ORDER BY datetime DESC, update_id DESC, status DESC) AS place
    FROM seen WHERE status IS NOT NULL),
prices AS (
    SELECT prop_id, price, datetime, row_number() OVER (
        PARTITION BY prop_id, datetime < TIMESTAMP '2020-09-06' ORDER BY datetime DESC, update_id DESC, price DESC) AS place
    FROM seen WHERE price IS NOT NULL),
listings AS (
    SELECT prop_id, min(datetime) >= TIMESTAMP '2020-09-06' AS is_new, any_value(address) AS address, any_value(url) AS url
    FROM seen GROUP BY prop_id),
states AS (
    SELECT l.*, os.status AS old_status, coalesce(ns.status, os.status) AS status,
           op.price AS old_price, coalesce(np.price, op.price) AS price
    FROM listings l
    LEFT JOIN statuses os ON os.prop_id = l.prop_id AND os.place = 1 AND os.datetime < TIMESTAMP '2020-09-06'
    LEFT JOIN statuses ns ON ns.prop_id = l.prop_id AND ns.place = 1 AND ns.datetime >= TIMESTAMP '2020-09-06'
    LEFT JOIN prices op ON op.prop_id = l.prop_id AND op.place = 1 AND op.datetime < TIMESTAMP '2020-09-06'
    LEFT JOIN prices np ON np.prop_id = l.prop_id AND np.place = 1 AND np.datetime >= TIMESTAMP '2020-09-06')
SELECT prop_id, is_new, address, url, old_status, status, old_price, price,
       (price - old_price)::DOUBLE / nullif(old_price, 0) AS price_change
FROM states
WHERE is_new OR status IS DISTINCT FROM old_status OR price IS DISTINCT FROM old_price
