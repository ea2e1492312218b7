-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM (
SELECT *, CAST(date_trunc('month', CAST(make_timestamp(unixReviewTime * 1000000) AS DATE)) AS DATE) AS review_month
FROM reviews
)
