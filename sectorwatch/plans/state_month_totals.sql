-- All-sector totals per state and month.
SELECT rtrim(state) AS state, monthyear, sum(goldsteinscale_norm_sum) AS impact_total,
       sum(confidence_sum) AS confidence_total
FROM served_trends GROUP BY 1, 2
