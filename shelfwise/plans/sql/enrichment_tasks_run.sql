-- The 29 summary fields of the four catalogue tasks as (task, field, value).
WITH task_1 AS (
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
),
task_2 AS (
WITH f AS (
  SELECT asin, nullif(categories[1][1], '') AS category,
         map_keys(salesRank)[1] AS bestSalesCategory, map_values(salesRank)[1] AS bestSalesRank
  FROM products
)
SELECT count(asin) AS count_total,
       avg(bestSalesRank) AS mean_bestSalesRank, var_samp(bestSalesRank) AS variance_bestSalesRank,
       count(*) FILTER (WHERE category IS NULL) AS numNulls_category,
       count(DISTINCT category) AS countDistinct_category,
       count(*) FILTER (WHERE bestSalesRank IS NULL) AS numNulls_bestSalesCategory,
       count(DISTINCT bestSalesCategory) AS countDistinct_bestSalesCategory
FROM f
),
task_3 AS (
WITH l AS (SELECT asin, related['also_viewed'] AS ids FROM products),
e AS (SELECT asin AS src, unnest(ids) AS dst FROM l),
m AS (
  SELECT e.src, avg(p.price) AS mp
  FROM e JOIN products p ON p.asin = e.dst
  WHERE p.price IS NOT NULL GROUP BY e.src
), t AS (
  SELECT l.asin, m.mp AS mp, CASE WHEN len(l.ids) > 0 THEN len(l.ids) END AS cnt
  FROM l LEFT JOIN m ON m.src = l.asin
)
SELECT count(asin) AS count_total,
       avg(mp) AS mean_meanPriceAlsoViewed, var_samp(mp) AS variance_meanPriceAlsoViewed,
       count(*) FILTER (WHERE mp IS NULL) AS numNulls_meanPriceAlsoViewed,
       avg(cnt) AS mean_countAlsoViewed, var_samp(cnt) AS variance_countAlsoViewed,
       count(*) FILTER (WHERE cnt IS NULL) AS numNulls_countAlsoViewed
FROM t
),
task_4 AS (
WITH n AS (SELECT asin, title, CAST(CAST(price AS FLOAT) AS DOUBLE) AS p FROM products),
s AS (SELECT avg(p) AS m, quantile_disc(p, 0.5) AS d FROM n),
i AS (
  SELECT asin, coalesce(p, s.m) AS mi, coalesce(p, s.d) AS di,
         CASE WHEN title IS NULL OR title = '' THEN 'unknown' ELSE title END AS t
  FROM n, s
)
SELECT count(asin) AS count_total,
       avg(mi) AS mean_meanImputedPrice, var_samp(mi) AS variance_meanImputedPrice,
       count(*) FILTER (WHERE mi IS NULL) AS numNulls_meanImputedPrice,
       avg(di) AS mean_medianImputedPrice, var_samp(di) AS variance_medianImputedPrice,
       count(*) FILTER (WHERE di IS NULL) AS numNulls_medianImputedPrice,
       count(*) FILTER (WHERE t = 'unknown') AS numUnknowns_unknownImputedTitle
FROM i
)
SELECT 'task_1' AS task, 'count_total' AS field, CAST(count_total AS DOUBLE) AS value FROM task_1
UNION ALL SELECT 'task_1' AS task, 'mean_meanRating' AS field, CAST(mean_meanRating AS DOUBLE) AS value FROM task_1
UNION ALL SELECT 'task_1' AS task, 'variance_meanRating' AS field, CAST(variance_meanRating AS DOUBLE) AS value FROM task_1
UNION ALL SELECT 'task_1' AS task, 'numNulls_meanRating' AS field, CAST(numNulls_meanRating AS DOUBLE) AS value FROM task_1
UNION ALL SELECT 'task_1' AS task, 'mean_countRating' AS field, CAST(mean_countRating AS DOUBLE) AS value FROM task_1
UNION ALL SELECT 'task_1' AS task, 'variance_countRating' AS field, CAST(variance_countRating AS DOUBLE) AS value FROM task_1
UNION ALL SELECT 'task_1' AS task, 'numNulls_countRating' AS field, CAST(numNulls_countRating AS DOUBLE) AS value FROM task_1
UNION ALL SELECT 'task_2' AS task, 'count_total' AS field, CAST(count_total AS DOUBLE) AS value FROM task_2
UNION ALL SELECT 'task_2' AS task, 'mean_bestSalesRank' AS field, CAST(mean_bestSalesRank AS DOUBLE) AS value FROM task_2
UNION ALL SELECT 'task_2' AS task, 'variance_bestSalesRank' AS field, CAST(variance_bestSalesRank AS DOUBLE) AS value FROM task_2
UNION ALL SELECT 'task_2' AS task, 'numNulls_category' AS field, CAST(numNulls_category AS DOUBLE) AS value FROM task_2
UNION ALL SELECT 'task_2' AS task, 'countDistinct_category' AS field, CAST(countDistinct_category AS DOUBLE) AS value FROM task_2
UNION ALL SELECT 'task_2' AS task, 'numNulls_bestSalesCategory' AS field, CAST(numNulls_bestSalesCategory AS DOUBLE) AS value FROM task_2
UNION ALL SELECT 'task_2' AS task, 'countDistinct_bestSalesCategory' AS field, CAST(countDistinct_bestSalesCategory AS DOUBLE) AS value FROM task_2
UNION ALL SELECT 'task_3' AS task, 'count_total' AS field, CAST(count_total AS DOUBLE) AS value FROM task_3
UNION ALL SELECT 'task_3' AS task, 'mean_meanPriceAlsoViewed' AS field, CAST(mean_meanPriceAlsoViewed AS DOUBLE) AS value FROM task_3
UNION ALL SELECT 'task_3' AS task, 'variance_meanPriceAlsoViewed' AS field, CAST(variance_meanPriceAlsoViewed AS DOUBLE) AS value FROM task_3
UNION ALL SELECT 'task_3' AS task, 'numNulls_meanPriceAlsoViewed' AS field, CAST(numNulls_meanPriceAlsoViewed AS DOUBLE) AS value FROM task_3
UNION ALL SELECT 'task_3' AS task, 'mean_countAlsoViewed' AS field, CAST(mean_countAlsoViewed AS DOUBLE) AS value FROM task_3
UNION ALL SELECT 'task_3' AS task, 'variance_countAlsoViewed' AS field, CAST(variance_countAlsoViewed AS DOUBLE) AS value FROM task_3
UNION ALL SELECT 'task_3' AS task, 'numNulls_countAlsoViewed' AS field, CAST(numNulls_countAlsoViewed AS DOUBLE) AS value FROM task_3
UNION ALL SELECT 'task_4' AS task, 'count_total' AS field, CAST(count_total AS DOUBLE) AS value FROM task_4
UNION ALL SELECT 'task_4' AS task, 'mean_meanImputedPrice' AS field, CAST(mean_meanImputedPrice AS DOUBLE) AS value FROM task_4
UNION ALL SELECT 'task_4' AS task, 'variance_meanImputedPrice' AS field, CAST(variance_meanImputedPrice AS DOUBLE) AS value FROM task_4
UNION ALL SELECT 'task_4' AS task, 'numNulls_meanImputedPrice' AS field, CAST(numNulls_meanImputedPrice AS DOUBLE) AS value FROM task_4
UNION ALL SELECT 'task_4' AS task, 'mean_medianImputedPrice' AS field, CAST(mean_medianImputedPrice AS DOUBLE) AS value FROM task_4
UNION ALL SELECT 'task_4' AS task, 'variance_medianImputedPrice' AS field, CAST(variance_medianImputedPrice AS DOUBLE) AS value FROM task_4
UNION ALL SELECT 'task_4' AS task, 'numNulls_medianImputedPrice' AS field, CAST(numNulls_medianImputedPrice AS DOUBLE) AS value FROM task_4
UNION ALL SELECT 'task_4' AS task, 'numUnknowns_unknownImputedTitle' AS field, CAST(numUnknowns_unknownImputedTitle AS DOUBLE) AS value FROM task_4
