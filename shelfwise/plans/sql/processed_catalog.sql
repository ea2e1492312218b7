SELECT asin,
       CASE WHEN title IS NULL OR title = '' THEN 'unknown' ELSE title END AS title,
       coalesce(nullif(categories[1][1], ''), 'unknown') AS category
FROM products
