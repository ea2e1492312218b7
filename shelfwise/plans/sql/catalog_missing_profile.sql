-- Percent NULL (or NaN for doubles) per column of products and reviews.
WITH p AS (
  SELECT
    avg(CASE WHEN asin IS NULL THEN 1.0 ELSE 0.0 END) AS asin,
    avg(CASE WHEN title IS NULL THEN 1.0 ELSE 0.0 END) AS title,
    avg(CASE WHEN price IS NULL OR isnan(price) THEN 1.0 ELSE 0.0 END) AS price,
    avg(CASE WHEN imUrl IS NULL THEN 1.0 ELSE 0.0 END) AS imUrl,
    avg(CASE WHEN brand IS NULL THEN 1.0 ELSE 0.0 END) AS brand,
    avg(CASE WHEN categories IS NULL THEN 1.0 ELSE 0.0 END) AS categories,
    avg(CASE WHEN salesRank IS NULL THEN 1.0 ELSE 0.0 END) AS salesRank,
    avg(CASE WHEN related IS NULL THEN 1.0 ELSE 0.0 END) AS related,
    avg(CASE WHEN description IS NULL THEN 1.0 ELSE 0.0 END) AS description
  FROM products
), r AS (
  SELECT
    avg(CASE WHEN reviewerID IS NULL THEN 1.0 ELSE 0.0 END) AS reviewerID,
    avg(CASE WHEN asin IS NULL THEN 1.0 ELSE 0.0 END) AS asin,
    avg(CASE WHEN reviewerName IS NULL THEN 1.0 ELSE 0.0 END) AS reviewerName,
    avg(CASE WHEN helpful IS NULL THEN 1.0 ELSE 0.0 END) AS helpful,
    avg(CASE WHEN reviewText IS NULL THEN 1.0 ELSE 0.0 END) AS reviewText,
    avg(CASE WHEN overall IS NULL OR isnan(overall) THEN 1.0 ELSE 0.0 END) AS overall,
    avg(CASE WHEN summary IS NULL THEN 1.0 ELSE 0.0 END) AS summary,
    avg(CASE WHEN unixReviewTime IS NULL THEN 1.0 ELSE 0.0 END) AS unixReviewTime,
    avg(CASE WHEN reviewTime IS NULL THEN 1.0 ELSE 0.0 END) AS reviewTime,
    avg(CASE WHEN loaded_at IS NULL THEN 1.0 ELSE 0.0 END) AS loaded_at
  FROM reviews
)
SELECT 'products' AS "table", "column", CAST(share AS DOUBLE) * 100 AS pct
FROM (UNPIVOT p ON COLUMNS(*) INTO NAME "column" VALUE share)
UNION ALL
SELECT 'reviews', "column", CAST(share AS DOUBLE) * 100
FROM (UNPIVOT r ON COLUMNS(*) INTO NAME "column" VALUE share)
