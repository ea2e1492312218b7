SELECT overall, count(*) AS n_reviews,
       CAST(sum(helpful[1]) AS BIGINT) AS helpful_votes,
       CAST(sum(helpful[2]) AS BIGINT) AS total_votes,
       CASE WHEN sum(helpful[2]) <> 0 THEN CAST(sum(helpful[1]) AS DOUBLE) / sum(helpful[2]) END AS helpful_share
FROM reviews
WHERE helpful IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
GROUP BY overall
