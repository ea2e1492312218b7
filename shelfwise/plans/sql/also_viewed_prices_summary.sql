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
