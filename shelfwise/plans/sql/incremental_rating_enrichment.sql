-- Mean and count of usable review ratings per catalogue product.
WITH s AS (
  SELECT asin,
         avg(CASE WHEN NOT isnan(overall) THEN overall END) AS m,
         count(CASE WHEN NOT isnan(overall) THEN overall END) AS c
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin
)
SELECT p.asin, s.m AS meanRating, s.c AS countRating
FROM products p LEFT JOIN s ON p.asin = s.asin
