-- Pearson r of export price and review rating over every matching
-- (export row, review row) pair with both values present.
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
