WITH RECURSIVE ids AS (
    SELECT DISTINCT prop_id, mls_no FROM property_records WHERE prop_id IS NOT NULL),
linked AS (
    SELECT DISTINCT a.prop_id AS a, b.prop_id AS b FROM ids a JOIN ids b ON a.mls_no = b.mls_no),
reached AS (
    SELECT DISTINCT prop_id, prop_id AS other FROM ids
    UNION
    SELECT r.prop_id, l.b FROM reached r JOIN linked l ON r.other = l.a),
seen AS (
    SELECT prop_id, count(*) AS n FROM (SELECT DISTINCT * FROM listing_updates) GROUP BY prop_id)
SELECT r.prop_id, min(r.other) AS merged_id, count(*) AS group_size, coalesce(any_value(s.n), 0) AS n_updates
FROM reached r LEFT JOIN seen s USING (prop_id) GROUP BY r.prop_id
