WITH v AS (
  SELECT 'overall' AS measure, overall AS x FROM reviews
  UNION ALL SELECT 'helpful_votes', CAST(helpful[1] AS DOUBLE) FROM reviews
  UNION ALL SELECT 'total_votes', CAST(helpful[2] AS DOUBLE) FROM reviews
), w AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x)),
m AS (SELECT * FROM (VALUES ('overall'), ('helpful_votes'), ('total_votes')) t(measure))
SELECT m.measure, count(w.x) AS n, avg(w.x) AS mean, stddev_samp(w.x) AS std,
       median(w.x) AS median, min(w.x) AS min, max(w.x) AS max
FROM m LEFT JOIN w ON w.measure = m.measure GROUP BY m.measure
