-- The whole catalogue at the end of every day with a change, built anew for each day.
WITH u AS (
  SELECT DISTINCT update_id, asin, lower(trim(op)) AS o, changed_at, title, price, nullif(categories[1][1], '') AS category
  FROM product_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
), days AS (
  SELECT DISTINCT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM u
), w AS (
  SELECT * FROM (
    SELECT day, u.*, row_number() OVER (PARTITION BY day, asin ORDER BY changed_at DESC, update_id DESC) AS rn
    FROM days JOIN u ON CAST(changed_at AT TIME ZONE 'UTC' AS DATE) <= day
  ) WHERE rn = 1
), state AS (
  SELECT day, title, price, category FROM w WHERE o = 'upsert'
  UNION ALL
  SELECT day, title, price, nullif(categories[1][1], '') FROM days, products p
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.day = days.day AND w.asin = p.asin)
)
SELECT days.day, count(state.day) AS n_products, count(state.day) FILTER (coalesce(title, '') = '') AS n_no_title,
       count(state.day) FILTER (price IS NULL) AS n_no_price, count(state.day) FILTER (category IS NULL) AS n_no_category,
       avg(price) AS mean_price
FROM days LEFT JOIN state ON days.day = state.day GROUP BY days.day
