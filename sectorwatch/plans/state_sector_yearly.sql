-- Yearly totals and per-event means per state and sector.
WITH g AS (
    SELECT rtrim(state) AS state, year, actor1type1code, CAST(sum(event_counts) AS BIGINT) AS event_counts,
           sum(goldsteinscale_norm_sum) AS impact_sum, sum(confidence_sum) AS confidence_sum
    FROM served_trends GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN event_counts <> 0 THEN impact_sum / event_counts END AS mean_impact,
       CASE WHEN event_counts <> 0 THEN confidence_sum / event_counts END AS mean_confidence
FROM g
