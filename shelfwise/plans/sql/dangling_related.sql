-- Ids in related text versus export ids, compared in both directions.
WITH r AS (
  SELECT DISTINCT unnest(regexp_extract_all(related, '[A-Z0-9]{10}')) AS id
  FROM product_dump WHERE related IS NOT NULL
), a AS (SELECT DISTINCT asin AS id FROM product_dump),
c AS (
  SELECT (SELECT count(*) FROM r WHERE id NOT IN (SELECT id FROM a)) AS nd,
         (SELECT count(*) FROM a WHERE id NOT IN (SELECT id FROM r)) AS nu
)
SELECT CAST(nd + nu > 0 AS INTEGER) AS flag, nd AS n_dangling, nu AS n_unreferenced FROM c
