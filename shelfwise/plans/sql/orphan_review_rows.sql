-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM (
SELECT r.* FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
)
