-- Lines per event file, whatever the letter case of its suffix.
SELECT file_name, count(*) AS lines FROM feed_lines WHERE lower(file_name) LIKE '%.export.csv' GROUP BY 1
