-- Super-category and first listed sales-rank entry per product.
SELECT asin,
       nullif(categories[1][1], '') AS category,
       map_keys(salesRank)[1] AS bestSalesCategory,
       map_values(salesRank)[1] AS bestSalesRank
FROM products
