-- Every served row's share of its state's monthly impact and confidence.
WITH shares AS (
    SELECT rtrim(state) AS state, monthyear, actor1type1code,
           CASE WHEN sum(goldsteinscale_norm_sum) OVER w <> 0
                THEN goldsteinscale_norm_sum * 100 / sum(goldsteinscale_norm_sum) OVER w END AS impact,
           CASE WHEN sum(confidence_sum) OVER w <> 0
                THEN confidence_sum * 100 / sum(confidence_sum) OVER w END AS confidence
    FROM served_trends
    WINDOW w AS (PARTITION BY rtrim(state), monthyear)
)
SELECT * FROM shares
