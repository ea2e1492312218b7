WITH p AS (SELECT * FROM range(8) t(position))
SELECT e.split, CAST(p.position AS INTEGER) AS position, count(*) AS n, avg(e.features[p.position + 1]) AS mean
FROM rating_examples e CROSS JOIN p GROUP BY e.split, p.position
