-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (arrival_hour AT TIME ZONE 'UTC' AS arrival_hour) FROM (
WITH h AS (
  SELECT asin, to_timestamp(floor(epoch_us(loaded_at) / 3600000000) * 3600) AS arrival_hour FROM reviews
), t AS (SELECT arrival_hour, count(*) AS total FROM h GROUP BY arrival_hour)
SELECT h.asin, h.arrival_hour, count(*) AS n_reviews, count(*) / any_value(t.total) AS share
FROM h JOIN t USING (arrival_hour) WHERE h.asin IS NOT NULL
GROUP BY h.asin, h.arrival_hour
)
