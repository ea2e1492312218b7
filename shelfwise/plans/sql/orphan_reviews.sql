-- Reviews whose asin is absent from the export (NULL only matches NULL).
WITH o AS (
  SELECT r.asin FROM reviews r
  WHERE NOT EXISTS (SELECT 1 FROM product_dump d WHERE d.asin IS NOT DISTINCT FROM r.asin)
)
SELECT CAST(count(*) > 0 AS INTEGER) AS flag, count(*) AS n_rows, count(DISTINCT asin) AS n_ids FROM o
