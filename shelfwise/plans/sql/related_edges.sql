WITH l AS (SELECT asin, unnest(map_entries(related)) AS e FROM products)
SELECT asin AS src, e.key AS relation,
       CAST(unnest(range(len(e.value))) AS INTEGER) AS position, unnest(e.value) AS dst
FROM l
