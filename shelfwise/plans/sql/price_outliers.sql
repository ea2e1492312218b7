-- Products whose modified z-score 0.6745 * (price - median) / MAD, within
-- their super-category, exceeds 3.5 in absolute value.
WITH p AS (
  SELECT asin, nullif(categories[1][1], '') AS category, price FROM products
  WHERE price IS NOT NULL AND nullif(categories[1][1], '') IS NOT NULL
), m AS (SELECT category, median(price) AS category_median FROM p GROUP BY category),
d AS (SELECT p.*, m.category_median, abs(p.price - m.category_median) AS dev FROM p JOIN m USING (category)),
a AS (SELECT category, median(dev) AS category_mad FROM d GROUP BY category),
z AS (
  SELECT d.asin, d.category, d.price, d.category_median, a.category_mad,
         0.6745 * (d.price - d.category_median) / a.category_mad AS modified_z
  FROM d JOIN a USING (category) WHERE a.category_mad > 0
)
SELECT * FROM z WHERE abs(modified_z) > 3.5
