-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM (
WITH d AS (SELECT DISTINCT * FROM reviews),
r AS (
  SELECT *, row_number() OVER (PARTITION BY reviewerID, asin ORDER BY loaded_at DESC, unixReviewTime DESC,
           overall DESC NULLS LAST, summary DESC NULLS LAST, reviewText DESC NULLS LAST,
           reviewerName DESC NULLS LAST, reviewTime DESC NULLS LAST, helpful DESC NULLS LAST) AS rn
  FROM d
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
)
