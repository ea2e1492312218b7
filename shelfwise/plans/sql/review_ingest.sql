-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM (
SELECT * FROM reviews
WHERE asin IS NOT NULL AND regexp_full_match(asin, '[A-Z0-9]{10}')
  AND (overall IS NULL OR (NOT isnan(overall) AND overall BETWEEN 1 AND 5))
)
