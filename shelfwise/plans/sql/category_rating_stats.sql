WITH c AS (SELECT asin, nullif(categories[1][1], '') AS category FROM products),
j AS (SELECT c.category, c.asin, r.asin AS rasin, r.overall FROM c LEFT JOIN reviews r ON r.asin = c.asin)
SELECT category,
       count(DISTINCT asin) AS n_products,
       count(rasin) AS n_reviews,
       count(CASE WHEN NOT isnan(overall) THEN 1 END) AS n_ratings,
       avg(CASE WHEN NOT isnan(overall) THEN overall END) AS mean_rating
FROM j GROUP BY category
