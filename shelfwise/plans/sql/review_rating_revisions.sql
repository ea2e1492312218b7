-- Reviews whose current version has another rating than their first.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (first_loaded_at AT TIME ZONE 'UTC' AS first_loaded_at, current_loaded_at AT TIME ZONE 'UTC' AS current_loaded_at) FROM (
WITH d AS (SELECT DISTINCT * FROM reviews),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY reviewerID, asin ORDER BY loaded_at, unixReviewTime,
      overall NULLS FIRST, summary NULLS FIRST, reviewText NULLS FIRST, reviewerName NULLS FIRST,
      reviewTime NULLS FIRST, helpful NULLS FIRST) AS up,
    row_number() OVER (PARTITION BY reviewerID, asin ORDER BY loaded_at DESC, unixReviewTime DESC,
      overall DESC NULLS LAST, summary DESC NULLS LAST, reviewText DESC NULLS LAST, reviewerName DESC NULLS LAST,
      reviewTime DESC NULLS LAST, helpful DESC NULLS LAST) AS down,
    count(*) OVER (PARTITION BY reviewerID, asin) AS n_versions
  FROM d
), f AS (SELECT reviewerID, asin, overall, loaded_at FROM r WHERE up = 1),
l AS (SELECT reviewerID, asin, overall, loaded_at, n_versions FROM r WHERE down = 1)
SELECT l.reviewerID, l.asin, l.n_versions, f.overall AS first_rating, l.overall AS current_rating,
       f.loaded_at AS first_loaded_at, l.loaded_at AS current_loaded_at
FROM l JOIN f ON f.reviewerID = l.reviewerID AND f.asin IS NOT DISTINCT FROM l.asin
WHERE f.overall IS DISTINCT FROM l.overall
)
