-- Percent missing per column of the text export and the review table,
-- rounded to 4 decimals (halves to even) before scaling to a percentage.
WITH d AS (
  SELECT
    avg(CASE WHEN asin IS NULL OR asin IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN 1.0 ELSE 0.0 END) AS asin,
    avg(CASE WHEN title IS NULL OR title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN 1.0 ELSE 0.0 END) AS title,
    avg(CASE WHEN price IS NULL OR price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN 1.0 ELSE 0.0 END) AS price,
    avg(CASE WHEN categories IS NULL OR categories IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN 1.0 ELSE 0.0 END) AS categories,
    avg(CASE WHEN salesRank IS NULL OR salesRank IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN 1.0 ELSE 0.0 END) AS salesRank,
    avg(CASE WHEN related IS NULL OR related IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN 1.0 ELSE 0.0 END) AS related
  FROM product_dump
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
), long AS (
  SELECT 'products' AS "table", "column", share FROM (UNPIVOT d ON COLUMNS(*) INTO NAME "column" VALUE share)
  UNION ALL
  SELECT 'reviews', "column", share FROM (UNPIVOT r ON COLUMNS(*) INTO NAME "column" VALUE share)
)
SELECT "table", "column", round_even(CAST(share AS DOUBLE), 4) * 100 AS pct FROM long
