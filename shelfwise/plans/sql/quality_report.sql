-- All six data-quality answers as (question, field, value).
WITH q1 AS (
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
),
q2 AS (
WITH p AS (
  SELECT asin,
         CASE WHEN price IS NOT NULL
               AND price NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA')
               AND regexp_full_match(price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
  FROM product_dump
), pairs AS (
  SELECT p.price AS x, r.overall AS y
  FROM p JOIN reviews r ON p.asin = r.asin
  WHERE p.price IS NOT NULL AND r.overall IS NOT NULL AND NOT isnan(r.overall)
)
SELECT CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
            THEN round_even(corr(y, x), 2) END AS r,
       count(*) AS n_pairs
FROM pairs
),
q3 AS (
WITH p AS (
  SELECT CASE WHEN price IS NOT NULL
               AND price NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA')
               AND regexp_full_match(price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
  FROM product_dump
)
SELECT round_even(avg(price), 2) AS mean,
       round_even(stddev_samp(price), 2) AS std,
       round_even(median(price), 2) AS median,
       round_even(min(price), 2) AS min,
       round_even(max(price), 2) AS max,
       count(price) AS n
FROM p
),
q4 AS (
WITH c AS (
  SELECT categories AS c FROM product_dump
  WHERE categories IS NOT NULL
    AND categories NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA')
    AND regexp_full_match(categories,
      '\s*\[\s*(\[\s*(u?(''([^''\\\n]|\\.)*''|"([^"\\\n]|\\.)*")(\s*,\s*u?(''([^''\\\n]|\\.)*''|"([^"\\\n]|\\.)*"))*\s*)?\](\s*,\s*\[\s*(u?(''([^''\\\n]|\\.)*''|"([^"\\\n]|\\.)*")(\s*,\s*u?(''([^''\\\n]|\\.)*''|"([^"\\\n]|\\.)*"))*\s*)?\])*\s*)?\]\s*')
), f AS (
  SELECT regexp_extract(c, '^\s*\[\s*\[\s*u?(''([^''\\\n]|\\.)*''|"([^"\\\n]|\\.)*")', 1) AS q FROM c
), cat AS (
  SELECT nullif(substr(q, 2, length(q) - 2), '') AS category FROM f WHERE q <> ''
)
SELECT category, count(*) AS n FROM cat WHERE category IS NOT NULL
GROUP BY category ORDER BY n DESC, category
),
q5 AS (
WITH o AS (
  SELECT r.asin FROM reviews r
  WHERE NOT EXISTS (SELECT 1 FROM product_dump d WHERE d.asin IS NOT DISTINCT FROM r.asin)
)
SELECT CAST(count(*) > 0 AS INTEGER) AS flag, count(*) AS n_rows, count(DISTINCT asin) AS n_ids FROM o
),
q6 AS (
WITH r AS (
  SELECT DISTINCT unnest(regexp_extract_all(related, '[A-Z0-9]{10}')) AS id
  FROM product_dump WHERE related IS NOT NULL
), a AS (SELECT DISTINCT asin AS id FROM product_dump),
c AS (
  SELECT (SELECT count(*) FROM r WHERE id NOT IN (SELECT id FROM a)) AS nd,
         (SELECT count(*) FROM a WHERE id NOT IN (SELECT id FROM r)) AS nu
)
SELECT CAST(nd + nu > 0 AS INTEGER) AS flag, nd AS n_dangling, nu AS n_unreferenced FROM c
)
SELECT 'q1' AS question, "table" || '.' || "column" AS field, CAST(pct AS DOUBLE) AS value FROM q1
UNION ALL SELECT 'q2', 'r', CAST(r AS DOUBLE) FROM q2
UNION ALL SELECT 'q3', 'mean', CAST(mean AS DOUBLE) FROM q3
UNION ALL SELECT 'q3', 'std', CAST(std AS DOUBLE) FROM q3
UNION ALL SELECT 'q3', '50%', CAST(median AS DOUBLE) FROM q3
UNION ALL SELECT 'q3', 'min', CAST(min AS DOUBLE) FROM q3
UNION ALL SELECT 'q3', 'max', CAST(max AS DOUBLE) FROM q3
UNION ALL SELECT 'q4', category, CAST(n AS DOUBLE) FROM q4
UNION ALL SELECT 'q5', 'flag', CAST(flag AS DOUBLE) FROM q5
UNION ALL SELECT 'q6', 'flag', CAST(flag AS DOUBLE) FROM q6
