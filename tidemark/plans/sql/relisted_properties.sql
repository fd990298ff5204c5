SELECT pid, count(DISTINCT mls_no) AS n_listings, count(DISTINCT address) AS n_addresses,
       min(list_date) AS first_list_date, max(list_date) AS last_list_date
FROM property_records WHERE pid IS NOT NULL AND mls_no IS NOT NULL
GROUP BY pid HAVING count(DISTINCT mls_no) >= 2
