-- Export rows per super-category: the first quoted string of the first list
-- of a well-formed categories literal ('' and unreadable cells give none).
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
