SELECT url, CASE WHEN url LIKE '%cutsheet%' THEN 'printable' WHEN url LIKE '%property%' THEN 'detail'
            ELSE 'unsupported' END AS route
FROM (SELECT url FROM fetch_failures UNION SELECT url FROM listing_pages) WHERE url IS NOT NULL
