WITH c AS (SELECT asin, nullif(categories[1][1], '') AS category FROM products),
s AS (
  SELECT asin, avg(CASE WHEN NOT isnan(overall) THEN overall END) AS m,
         count(CASE WHEN NOT isnan(overall) THEN 1 END) AS n
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin
), q AS (
  SELECT c.category, s.asin, s.m, s.n FROM s JOIN c ON c.asin = s.asin
  WHERE c.category IS NOT NULL AND s.n >= 20
), rk AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY m DESC, n DESC, asin) AS rk FROM q
)
SELECT category, CAST(rk AS INTEGER) AS rank, asin, m AS mean_rating, n AS n_ratings FROM rk WHERE rk <= 10
