SELECT reviewerID, count(*) AS n_reviews, count(DISTINCT asin) AS n_products,
       avg(CASE WHEN NOT isnan(overall) THEN overall END) AS mean_rating,
       CAST(make_timestamp(min(unixReviewTime) * 1000000) AS DATE) AS first_review,
       CAST(make_timestamp(max(unixReviewTime) * 1000000) AS DATE) AS last_review
FROM reviews GROUP BY reviewerID
