-- On time: arrived before the end of the review's UTC day plus three days.
WITH x AS (
  SELECT CAST(make_timestamp(unixReviewTime * 1000000) AS DATE) AS review_day, overall,
         epoch_us(loaded_at) < (floor(unixReviewTime / 86400) + 4) * 86400000000 AS on_time
  FROM reviews
)
SELECT review_day,
       count(*) FILTER (WHERE on_time) AS n_reviews,
       avg(CASE WHEN on_time AND NOT isnan(overall) THEN overall END) AS mean_rating,
       count(*) FILTER (WHERE NOT on_time) AS n_late
FROM x GROUP BY review_day HAVING count(*) FILTER (WHERE on_time) > 0
