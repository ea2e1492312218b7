-- Prices narrowed to 32-bit floats, filled with their mean and their lower
-- median; titles NULL or '' become 'unknown'.
WITH n AS (SELECT asin, title, CAST(CAST(price AS FLOAT) AS DOUBLE) AS p FROM products),
s AS (SELECT avg(p) AS m, quantile_disc(p, 0.5) AS d FROM n)
SELECT asin,
       coalesce(p, s.m) AS meanImputedPrice,
       coalesce(p, s.d) AS medianImputedPrice,
       CASE WHEN title IS NULL OR title = '' THEN 'unknown' ELSE title END AS unknownImputedTitle
FROM n, s
