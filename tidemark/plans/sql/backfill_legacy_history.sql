WITH keys AS (
    SELECT address, mls_no,
           dense_rank() OVER (ORDER BY address ASC NULLS LAST, mls_no ASC NULLS LAST) AS prop_id
    FROM (SELECT DISTINCT address, mls_no FROM legacy_history)),
ev AS (
    SELECT floor(epoch(l.datetime))::BIGINT * 100000 + (l.mls_no % 100000) AS update_id, k.prop_id,
           l.datetime::TIMESTAMP AS datetime, l.status, l.price, l.days_on_market
    FROM legacy_history l
    JOIN keys k ON l.address IS NOT DISTINCT FROM k.address AND l.mls_no IS NOT DISTINCT FROM k.mls_no)
SELECT update_id, prop_id, datetime, status, price, days_on_market, NULL::VARCHAR AS source_file
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY update_id ORDER BY datetime, prop_id, status NULLS FIRST, price NULLS FIRST) AS r
    FROM ev WHERE update_id IS NOT NULL)
WHERE r = 1
