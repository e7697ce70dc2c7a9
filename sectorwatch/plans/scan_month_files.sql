-- Lines of the files published in 2019-07, with their kind (NULL for other kinds of file).
SELECT file_name, line_no,
       CASE WHEN lower(file_name) LIKE '%.export.csv' THEN 'export'
            WHEN lower(file_name) LIKE '%.mentions.csv' THEN 'mentions' END AS kind, line
FROM feed_lines
WHERE starts_with(file_name, '201907')
