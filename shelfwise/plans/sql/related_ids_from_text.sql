WITH d AS (SELECT DISTINCT * FROM product_dump WHERE related IS NOT NULL),
x AS (SELECT asin, regexp_extract_all(related, '[A-Z0-9]{10}') AS ids FROM d)
SELECT asin, CAST(unnest(range(len(ids))) AS INTEGER) AS position, unnest(ids) AS id FROM x
