WITH u AS (
  SELECT *, lower(trim(op)) AS o FROM product_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
    AND changed_at <= TIMESTAMPTZ '2014-08-16 00:00:00+00'
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asin ORDER BY changed_at DESC, update_id DESC) AS rn FROM u
  ) WHERE rn = 1
), m AS (
  SELECT coalesce(p.asin, w.asin) AS asin, w.o,
         CASE WHEN w.o = 'upsert' THEN w.title ELSE p.title END AS title,
         CASE WHEN w.o = 'upsert' THEN w.price ELSE p.price END AS price,
         CASE WHEN w.o = 'upsert' THEN w.categories ELSE p.categories END AS categories,
         CASE WHEN w.o = 'upsert' THEN w.salesRank ELSE p.salesRank END AS salesRank,
         CASE WHEN w.o = 'upsert' THEN w.related ELSE p.related END AS related
  FROM products p FULL JOIN w ON p.asin = w.asin
)
SELECT asin, title, price, categories, salesRank, related FROM m WHERE o IS NULL OR o = 'upsert'
