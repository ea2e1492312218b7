WITH t AS (SELECT CASE WHEN title IS NULL OR title = '' THEN 'unknown' ELSE title END AS title FROM products),
w AS (SELECT unnest(string_split(lower(title), ' ')) AS word FROM t)
SELECT word, count(*) AS occurrences FROM w GROUP BY word HAVING count(*) >= 100
