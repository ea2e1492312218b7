WITH e AS (SELECT asin AS src, unnest(flatten(map_values(related))) AS dst FROM products),
d AS (
  SELECT src, count(*) AS n FROM e
  WHERE dst IS NOT NULL AND dst NOT IN (SELECT asin FROM products) GROUP BY src
), s AS (
  SELECT asin, count(*) AS n_reviews, avg(CASE WHEN NOT isnan(overall) THEN overall END) AS m
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin
)
SELECT p.asin,
       (p.title IS NULL OR regexp_full_match(p.title, '\s*')) AS missing_title,
       p.price IS NULL AS missing_price,
       nullif(p.categories[1][1], '') IS NULL AS missing_category,
       coalesce(d.n, 0) AS n_dangling,
       coalesce(s.n_reviews, 0) AS n_reviews,
       s.m AS meanRating
FROM products p LEFT JOIN d ON d.src = p.asin LEFT JOIN s ON s.asin = p.asin
