-- Served groups stored more than once, with their distinct versions.
WITH v AS (SELECT event_counts, state, monthyear, year, actor1type1code, goldsteinscale_norm_sum, confidence_sum, count(*) AS n FROM served_trends GROUP BY ALL)
SELECT rtrim(state) AS state, monthyear, actor1type1code, sum(n) AS copies, count(*) AS versions
FROM v GROUP BY 1, 2, 3 HAVING sum(n) > 1
