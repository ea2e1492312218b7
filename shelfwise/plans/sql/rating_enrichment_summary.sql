WITH s AS (
  SELECT asin,
         avg(CASE WHEN NOT isnan(overall) THEN overall END) AS m,
         count(CASE WHEN NOT isnan(overall) THEN overall END) AS c
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin
), e AS (
  SELECT p.asin, s.m AS meanRating, s.c AS countRating FROM products p LEFT JOIN s ON p.asin = s.asin
)
SELECT count(asin) AS count_total,
       avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating,
       count(*) FILTER (WHERE meanRating IS NULL) AS numNulls_meanRating,
       avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating,
       count(*) FILTER (WHERE countRating IS NULL) AS numNulls_countRating
FROM e
