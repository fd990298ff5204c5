WITH props AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY prop_id ORDER BY last_update DESC NULLS LAST, address DESC NULLS LAST,
            mls_no DESC NULLS LAST, pid DESC NULLS LAST, loc_bin DESC NULLS LAST, type DESC NULLS LAST,
            postal DESC NULLS LAST, list_date DESC NULLS LAST) AS rn
        FROM property_records WHERE prop_id IS NOT NULL) WHERE rn = 1),
hist AS (
    SELECT u.prop_id, u.update_id, u.datetime::TIMESTAMP AS datetime, u.status, p.loc_bin, p.list_date
    FROM listing_updates u JOIN props p USING (prop_id)
    WHERE p.loc_bin <> 'Rest of Province' AND p.type IS NOT NULL AND u.status IS NOT NULL
      AND p.list_date >= DATE '2020-04-06'),
listings AS (
    SELECT prop_id, any_value(loc_bin) AS loc_bin, any_value(list_date) AS list_date,
           min(datetime::DATE) FILTER (status = 'Sold') AS sale,
           arg_max(status, (datetime, update_id, status)) AS last_status, max(datetime)::DATE AS last_day
    FROM hist GROUP BY prop_id),
spans AS (
    SELECT loc_bin, sale IS NOT NULL AS sold,
           greatest(1, date_diff('day', list_date, coalesce(sale, CASE WHEN last_status IN ('For Sale', 'Pending')
               THEN (SELECT max(datetime::TIMESTAMP)::DATE FROM listing_updates) ELSE last_day END))) AS days
    FROM listings),
sales AS (
    SELECT s.loc_bin, s.days, count(*) AS sold,
           (SELECT count(*) FROM spans r WHERE r.loc_bin = s.loc_bin AND r.days >= s.days) AS at_risk
    FROM spans s WHERE s.sold GROUP BY s.loc_bin, s.days)
SELECT loc_bin, days::INTEGER AS days, at_risk, sold,
       product(1 - sold::DOUBLE / at_risk) OVER (PARTITION BY loc_bin ORDER BY days) AS unsold_share
FROM sales
