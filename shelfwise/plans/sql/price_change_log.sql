-- Per upsert: the price in effect just before it (previous change, NULL
-- after a delete; the base catalogue's before the first change) and after.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (changed_at AT TIME ZONE 'UTC' AS changed_at) FROM (
WITH u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(trim(op)) AS o, row_number() OVER (PARTITION BY update_id) AS rn
    FROM product_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
  ) WHERE rn = 1
), c AS (
  SELECT *, lag(o) OVER w AS prev_op, lag(price) OVER w AS prev_price,
         row_number() OVER w AS k
  FROM u WINDOW w AS (PARTITION BY asin ORDER BY changed_at, update_id)
), x AS (
  SELECT c.asin, c.update_id, c.changed_at,
         CASE WHEN c.k = 1 THEN p.price WHEN c.prev_op = 'upsert' THEN c.prev_price END AS old_price,
         c.price AS new_price
  FROM c LEFT JOIN products p ON p.asin = c.asin
  WHERE c.o = 'upsert'
)
SELECT *, CASE WHEN old_price <> 0 THEN (new_price - old_price) / old_price * 100 END AS pct_change FROM x
)
