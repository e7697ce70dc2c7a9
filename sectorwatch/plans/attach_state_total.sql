-- Each served row with its state's all-sector totals for the month.
SELECT event_counts, rtrim(state) AS state, monthyear, year, actor1type1code, goldsteinscale_norm_sum, confidence_sum,
       sum(goldsteinscale_norm_sum) OVER (PARTITION BY rtrim(state), monthyear) AS state_impact_total,
       sum(confidence_sum) OVER (PARTITION BY rtrim(state), monthyear) AS state_confidence_total
FROM served_trends
