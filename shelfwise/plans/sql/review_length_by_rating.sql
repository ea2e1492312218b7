-- Review length in words per usable rating, over reviews with some text.
WITH r AS (
  SELECT overall, len(regexp_split_to_array(trim(reviewText), '\s+')) AS words
  FROM reviews
  WHERE overall IS NOT NULL AND NOT isnan(overall) AND reviewText IS NOT NULL AND trim(reviewText) <> ''
)
SELECT overall, count(*) AS n_reviews, avg(words) AS mean_words,
       median(CAST(words AS DOUBLE)) AS median_words, max(words) AS max_words
FROM r GROUP BY overall
