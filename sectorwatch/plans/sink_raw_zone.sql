-- Raw lines of event and mention files by kind and stamp, as stored and read back.
SELECT CASE WHEN lower(file_name) LIKE '%.export.csv' THEN 'export' ELSE 'mentions' END AS kind,
       split_part(file_name, '.', 1) AS stamp, line_no, line
FROM feed_lines
WHERE lower(file_name) LIKE '%.export.csv' OR lower(file_name) LIKE '%.mentions.csv'
