WITH r AS (
  SELECT overall, unnest(list_distinct(string_split(lower(reviewText), ' '))) AS word
  FROM reviews WHERE reviewText IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
)
SELECT word, count(*) AS n_reviews, avg(overall) AS mean_rating FROM r GROUP BY word HAVING count(*) >= 100
