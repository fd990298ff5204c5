SELECT url, CASE WHEN url LIKE '%cutsheet%' THEN 'printable' ELSE 'detail' END AS route
FROM (SELECT DISTINCT url FROM fetch_failures WHERE failed_on = DATE '2020-09-06'
      EXCEPT SELECT url FROM fetch_failures WHERE failed_on = DATE '2020-09-07'
      EXCEPT SELECT url FROM listing_pages WHERE fetched_at::TIMESTAMP::DATE = DATE '2020-09-07')
WHERE url LIKE '%cutsheet%' OR url LIKE '%property%'
