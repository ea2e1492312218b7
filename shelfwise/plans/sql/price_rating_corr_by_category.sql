WITH c AS (SELECT asin, price, nullif(categories[1][1], '') AS category FROM products WHERE price IS NOT NULL),
pairs AS (
  SELECT c.category, c.price AS x, r.overall AS y FROM c JOIN reviews r ON r.asin = c.asin
  WHERE r.overall IS NOT NULL AND NOT isnan(r.overall)
)
SELECT category, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r
FROM pairs GROUP BY category
