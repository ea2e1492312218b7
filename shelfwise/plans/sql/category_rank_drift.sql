-- Per best-sales category, products ranked in that same category before and
-- after the change feed: improved and worsened ranks, median rank each side.
WITH u AS (
  SELECT *, lower(trim(op)) AS o FROM product_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asin ORDER BY changed_at DESC, update_id DESC) AS rn FROM u
  ) WHERE rn = 1
), merged AS (
  SELECT coalesce(p.asin, w.asin) AS asin, w.o,
         CASE WHEN w.o = 'upsert' THEN w.salesRank ELSE p.salesRank END AS salesRank
  FROM products p FULL JOIN w ON p.asin = w.asin
), before AS (
  SELECT asin, map_keys(salesRank)[1] AS c, map_values(salesRank)[1] AS r0 FROM products
), after AS (
  SELECT asin, map_keys(salesRank)[1] AS c, map_values(salesRank)[1] AS r1 FROM merged WHERE o IS NULL OR o = 'upsert'
), both_sides AS (
  SELECT b.asin, b.c, b.r0, a.r1 FROM before b JOIN after a ON a.asin = b.asin AND a.c = b.c
  WHERE b.r0 IS NOT NULL AND a.r1 IS NOT NULL
)
SELECT c AS bestSalesCategory, count(*) AS n_products,
       count(*) FILTER (WHERE r1 < r0) AS n_improved, count(*) FILTER (WHERE r1 > r0) AS n_worsened,
       median(CAST(r0 AS DOUBLE)) AS median_rank_before, median(CAST(r1 AS DOUBLE)) AS median_rank_after
FROM both_sides GROUP BY c
