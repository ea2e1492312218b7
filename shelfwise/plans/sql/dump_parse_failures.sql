-- Present export cells (not a missing-value token) that do not read as
-- their column's type: a decimal price, or a literal of the right shape.
WITH t AS (
  SELECT price, categories, salesRank, related,
         '(u?(''([^''\\\n]|\\.)*''|"([^"\\\n]|\\.)*"))' AS s
  FROM product_dump
), g AS (
  SELECT *,
    '\[\s*(' || s || '(\s*,\s*' || s || ')*\s*)?\]' AS ls
  FROM t
), rx AS (
  SELECT *,
    '\s*\[\s*(' || ls || '(\s*,\s*' || ls || ')*\s*)?\]\s*' AS cat_rx,
    '\s*\{\s*(' || s || '\s*:\s*-?\d+(\s*,\s*' || s || '\s*:\s*-?\d+)*\s*)?\}\s*' AS rank_rx,
    '\s*\{\s*(' || s || '\s*:\s*' || ls || '(\s*,\s*' || s || '\s*:\s*' || ls || ')*\s*)?\}\s*' AS rel_rx
  FROM g
), flags AS (
  SELECT
    NOT (price IS NULL OR price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA')) AS hp,
    NOT (categories IS NULL OR categories IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA')) AS hc,
    NOT (salesRank IS NULL OR salesRank IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA')) AS hs,
    NOT (related IS NULL OR related IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA')) AS hr,
    regexp_full_match(price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') AS okp,
    regexp_full_match(categories, cat_rx) AS okc,
    regexp_full_match(salesRank, rank_rx) AS oks,
    regexp_full_match(related, rel_rx) AS okr
  FROM rx
)
SELECT 'price' AS "column", count(*) FILTER (WHERE hp) AS n_present, count(*) FILTER (WHERE hp AND NOT okp) AS n_failed FROM flags
UNION ALL SELECT 'categories', count(*) FILTER (WHERE hc), count(*) FILTER (WHERE hc AND NOT okc) FROM flags
UNION ALL SELECT 'salesRank', count(*) FILTER (WHERE hs), count(*) FILTER (WHERE hs AND NOT oks) FROM flags
UNION ALL SELECT 'related', count(*) FILTER (WHERE hr), count(*) FILTER (WHERE hr AND NOT okr) FROM flags
