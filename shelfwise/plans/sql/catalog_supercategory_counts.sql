SELECT nullif(categories[1][1], '') AS category, count(*) AS n
FROM products WHERE nullif(categories[1][1], '') IS NOT NULL
GROUP BY 1 ORDER BY n DESC, category
