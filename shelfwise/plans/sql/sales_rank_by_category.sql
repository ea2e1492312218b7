WITH f AS (SELECT map_keys(salesRank)[1] AS k, map_values(salesRank)[1] AS v FROM products)
SELECT k AS bestSalesCategory, count(*) AS n_products, count(v) AS n_ranked,
       min(v) AS min_rank, median(CAST(v AS DOUBLE)) AS median_rank, max(v) AS max_rank
FROM f WHERE k IS NOT NULL GROUP BY k
