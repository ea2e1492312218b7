WITH c AS (SELECT coalesce(nullif(categories[1][1], ''), 'unknown') AS category FROM products),
n AS (SELECT category, count(*) AS n FROM c GROUP BY category)
SELECT category, n, CAST(row_number() OVER (ORDER BY n DESC, category) - 1 AS DOUBLE) AS categoryIndex FROM n
