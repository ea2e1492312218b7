WITH e AS (SELECT asin AS src, unnest(flatten(map_values(related))) AS dst FROM products),
u AS (SELECT * FROM e WHERE dst IS NOT NULL AND dst NOT IN (SELECT asin FROM products))
SELECT dst AS id, count(*) AS n_refs, count(DISTINCT src) AS n_sources FROM u GROUP BY dst
