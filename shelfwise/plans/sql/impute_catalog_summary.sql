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
