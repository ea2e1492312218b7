WITH s AS (
  SELECT asin, avg(CASE WHEN NOT isnan(overall) THEN overall END) AS m
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin
), j AS (
  SELECT p.asin, s.m AS meanRating, nullif(p.categories[1][1], '') AS category
  FROM products p LEFT JOIN s ON s.asin = p.asin
), g AS (SELECT category, avg(meanRating) AS c FROM j GROUP BY category)
SELECT j.asin, j.meanRating, coalesce(j.meanRating, g.c) AS filledRating, j.meanRating IS NULL AS imputed
FROM j LEFT JOIN g ON j.category IS NOT DISTINCT FROM g.category
