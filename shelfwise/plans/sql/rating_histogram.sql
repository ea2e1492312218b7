SELECT asin, overall AS star, count(*) AS n FROM reviews
WHERE asin IS NOT NULL AND overall BETWEEN 1 AND 5
GROUP BY asin, overall
