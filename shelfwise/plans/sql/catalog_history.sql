-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to) FROM (
WITH u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(trim(op)) AS o, row_number() OVER (PARTITION BY update_id) AS rn
    FROM product_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
  ) WHERE rn = 1
), c AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY asin ORDER BY changed_at, update_id) AS valid_to FROM u
), f AS (SELECT asin, min(changed_at) AS first_change FROM u GROUP BY asin)
SELECT p.asin, CAST(NULL AS BIGINT) AS update_id, p.title, p.price, p.categories, p.salesRank, p.related,
       CAST(NULL AS TIMESTAMPTZ) AS valid_from, f.first_change AS valid_to, f.first_change IS NULL AS is_current
FROM products p LEFT JOIN f ON f.asin = p.asin
UNION ALL
SELECT asin, update_id, title, price, categories, salesRank, related, changed_at, valid_to, valid_to IS NULL
FROM c WHERE o = 'upsert'
)
