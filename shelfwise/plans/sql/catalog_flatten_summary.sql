WITH f AS (
  SELECT asin, nullif(categories[1][1], '') AS category,
         map_keys(salesRank)[1] AS bestSalesCategory, map_values(salesRank)[1] AS bestSalesRank
  FROM products
)
SELECT count(asin) AS count_total,
       avg(bestSalesRank) AS mean_bestSalesRank, var_samp(bestSalesRank) AS variance_bestSalesRank,
       count(*) FILTER (WHERE category IS NULL) AS numNulls_category,
       count(DISTINCT category) AS countDistinct_category,
       count(*) FILTER (WHERE bestSalesRank IS NULL) AS numNulls_bestSalesCategory,
       count(DISTINCT bestSalesCategory) AS countDistinct_bestSalesCategory
FROM f
