WITH e AS (SELECT DISTINCT unnest(flatten(map_values(related))) AS dst FROM products)
SELECT asin, title FROM products
WHERE asin NOT IN (SELECT dst FROM e WHERE dst IS NOT NULL)
