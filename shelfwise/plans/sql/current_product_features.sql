-- Features of every product of the merged catalogue.
WITH w AS (
  SELECT * FROM product_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY changed_at DESC, update_id DESC) = 1
), c AS (
  SELECT asin, title, price, categories, salesRank, related FROM w WHERE lower(trim(op)) = 'upsert'
  UNION ALL
  SELECT asin, title, price, categories, salesRank, related FROM products WHERE asin NOT IN (SELECT asin FROM w)
), r AS (
  SELECT asin, avg(overall) FILTER (NOT isnan(overall)) AS m, count(overall) FILTER (NOT isnan(overall)) AS n
  FROM reviews GROUP BY asin
), v AS (
  SELECT l.asin, avg(p.price) AS m
  FROM (SELECT asin, unnest(related['also_viewed']) AS id FROM c) l JOIN c p ON p.asin = l.id GROUP BY l.asin
), f AS (
  SELECT avg(CAST(CAST(price AS FLOAT) AS DOUBLE)) AS m, quantile_disc(CAST(CAST(price AS FLOAT) AS DOUBLE), 0.5) AS d FROM c
)
SELECT c.asin, r.m AS meanRating, r.n AS countRating,
       nullif(c.categories[1][1], '') AS category,
       map_keys(c.salesRank)[1] AS bestSalesCategory, map_values(c.salesRank)[1] AS bestSalesRank,
       v.m AS meanPriceAlsoViewed, nullif(len(c.related['also_viewed']), 0) AS countAlsoViewed,
       coalesce(CAST(CAST(c.price AS FLOAT) AS DOUBLE), f.m) AS meanImputedPrice,
       coalesce(CAST(CAST(c.price AS FLOAT) AS DOUBLE), f.d) AS medianImputedPrice,
       coalesce(nullif(c.title, ''), 'unknown') AS unknownImputedTitle
FROM c LEFT JOIN r ON r.asin = c.asin LEFT JOIN v ON v.asin = c.asin CROSS JOIN f
