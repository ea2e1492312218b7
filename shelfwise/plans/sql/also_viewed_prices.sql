-- Mean price of also-viewed products with a price, and the raw list length.
WITH l AS (SELECT asin, related['also_viewed'] AS ids FROM products),
e AS (SELECT asin AS src, unnest(ids) AS dst FROM l),
m AS (
  SELECT e.src, avg(p.price) AS mp
  FROM e JOIN products p ON p.asin = e.dst
  WHERE p.price IS NOT NULL GROUP BY e.src
)
SELECT l.asin, m.mp AS meanPriceAlsoViewed,
       CASE WHEN len(l.ids) > 0 THEN len(l.ids) END AS countAlsoViewed
FROM l LEFT JOIN m ON m.src = l.asin
