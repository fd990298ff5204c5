WITH props AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT prop_id, loc_bin, row_number() OVER (
            PARTITION BY prop_id ORDER BY last_update DESC NULLS LAST, address DESC NULLS LAST,
            mls_no DESC NULLS LAST, pid DESC NULLS LAST, loc_bin DESC NULLS LAST, type DESC NULLS LAST,
            postal DESC NULLS LAST, list_date DESC NULLS LAST) AS rn
        FROM property_records WHERE prop_id IS NOT NULL) WHERE rn = 1),
hist AS (
    SELECT u.prop_id, u.update_id, u.datetime::TIMESTAMP AS datetime, u.status, p.loc_bin
    FROM listing_updates u LEFT JOIN props p USING (prop_id)
    WHERE u.prop_id IS NOT NULL AND u.status IS NOT NULL),
months AS (
    SELECT unnest(generate_series(
        (SELECT date_trunc('month', min(datetime)) FROM hist)::TIMESTAMP,
        (SELECT date_trunc('month', max(datetime)) FROM hist)::TIMESTAMP, INTERVAL 1 MONTH)) AS month),
state AS (
    SELECT m.month, h.prop_id, any_value(h.loc_bin) AS loc_bin,
           arg_max(h.status, (h.datetime, h.update_id, h.status)) AS status
    FROM months m JOIN hist h ON h.datetime < m.month + INTERVAL 1 MONTH
    GROUP BY m.month, h.prop_id),
sales AS (
    SELECT date_trunc('month', min(datetime))::TIMESTAMP AS month, prop_id, any_value(loc_bin) AS loc_bin
    FROM hist WHERE status = 'Sold' GROUP BY prop_id),
counted AS (
    SELECT month, loc_bin, 1 AS active, 0 AS sold FROM state WHERE status IN ('For Sale', 'Pending')
    UNION ALL SELECT month, loc_bin, 0, 1 FROM sales)
SELECT month::DATE AS month, loc_bin, sum(active)::BIGINT AS active, sum(sold)::BIGINT AS sold,
       sum(active)::DOUBLE / nullif(sum(sold), 0) AS supply
FROM counted GROUP BY month, loc_bin
