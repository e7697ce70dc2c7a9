-- CA business sector's monthly mean impact and confidence per event.
SELECT monthyear AS time,
       CASE WHEN event_counts <> 0 THEN goldsteinscale_norm_sum / event_counts END AS impact,
       CASE WHEN event_counts <> 0 THEN confidence_sum / event_counts END AS confidence,
       'CA' AS metric
FROM served_trends WHERE rtrim(state) = 'CA' AND actor1type1code = 'BUS'
ORDER BY time ASC NULLS LAST
