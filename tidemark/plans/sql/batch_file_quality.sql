WITH lines AS (
    SELECT source_file, line_no,
           regexp_full_match(regexp_extract(source_file, '[^/]*$'), 'listings_[0-9]+\.csv') AS accepted,
           replace(value, '"', '') AS v
    FROM scrape_lines),
fixed AS (
    SELECT source_file, line_no, accepted,
           CASE WHEN contains(v, chr(9)) THEN v
                ELSE regexp_replace(regexp_replace(regexp_replace(v,
                     '([0-9]{2}\.[0-9]{6}),', '\1' || chr(9), 'g'),
                     ',(https)', chr(9) || '\1', 'g'),
                     ',([A-Z,])', chr(9) || '\1', 'g') END AS repaired
    FROM lines),
split AS (
    SELECT source_file, line_no, accepted, repaired, string_split(repaired, chr(9)) AS parts
    FROM fixed WHERE regexp_matches(repaired, '[A-Za-z]')),
recs AS (
    SELECT source_file, line_no, accepted, repaired,
           CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS fields
    FROM split),
valid AS (
    SELECT * FROM recs
    WHERE accepted
      AND regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
      AND try_cast(fields[1] AS TIMESTAMP) IS NOT NULL
      AND length(regexp_replace(coalesce(fields[2], ''), '^\s+|\s+$', '', 'g')) > 0),
per_file AS (SELECT source_file, count(*) AS lines FROM scrape_lines GROUP BY source_file),
per_rec AS (SELECT source_file, count(*) AS records, count(DISTINCT repaired) AS distinct_records
            FROM valid GROUP BY source_file)
SELECT f.source_file,
       regexp_full_match(regexp_extract(f.source_file, '[^/]*$'), 'listings_[0-9]+\.csv') AS accepted,
       f.lines, coalesce(r.records, 0) AS records, f.lines - coalesce(r.records, 0) AS rejected,
       coalesce(r.distinct_records, 0) AS distinct_records
FROM per_file f LEFT JOIN per_rec r ON f.source_file = r.source_file
