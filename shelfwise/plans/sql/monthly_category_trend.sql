WITH c AS (SELECT asin, nullif(categories[1][1], '') AS category FROM products),
j AS (
  SELECT c.category,
         CAST(date_trunc('month', CAST(make_timestamp(r.unixReviewTime * 1000000) AS DATE)) AS DATE) AS month,
         r.overall
  FROM reviews r JOIN c ON c.asin = r.asin
)
SELECT category, month, count(*) AS n_reviews,
       avg(CASE WHEN NOT isnan(overall) THEN overall END) AS mean_rating
FROM j GROUP BY category, month
