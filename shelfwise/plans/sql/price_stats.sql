-- Mean, sample std, exact median, min and max of export prices, 2 decimals.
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
