WITH l AS (SELECT asin, unnest(map_entries(related)) AS e FROM products),
l2 AS (SELECT asin, e.key AS relation, e.value AS ids FROM l),
ex AS (SELECT asin, relation, unnest(ids) AS dst FROM l2),
pr AS (
  SELECT ex.asin, ex.relation, count(*) AS n_priced, avg(p.price) AS mean_price
  FROM ex JOIN products p ON p.asin = ex.dst WHERE p.price IS NOT NULL
  GROUP BY ex.asin, ex.relation
)
SELECT l2.asin, l2.relation, coalesce(len(l2.ids), 0) AS n_listed,
       coalesce(pr.n_priced, 0) AS n_priced, pr.mean_price
FROM l2 LEFT JOIN pr ON pr.asin = l2.asin AND pr.relation = l2.relation
