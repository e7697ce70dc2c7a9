-- Lines, distinct lines and repeated lines per feed file.
WITH c AS (SELECT file_name, line, count(*) AS n FROM feed_lines GROUP BY 1, 2)
SELECT file_name, sum(n) AS lines, count(*) AS distinct_lines, sum(n) - count(*) AS repeated_lines
FROM c GROUP BY file_name
