WITH u AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM product_updates)
  WHERE rn = 1
)
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
       count(*) AS n_changes,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(changed_at) > 86400000000) AS n_late,
       max(epoch_us(loaded_at) - epoch_us(changed_at)) / 3600000000.0 AS max_delay_hours
FROM u GROUP BY 1
