-- File stamp (last run of digits) and its year-month for each manifest line with a digit.
SELECT line_no, regexp_extract(line, '([0-9]+)[^0-9]*$', 1) AS stamp,
       TRY_CAST(substr(regexp_extract(line, '([0-9]+)[^0-9]*$', 1), 1, 6) AS INTEGER) AS month
FROM feed_manifest WHERE regexp_matches(line, '[0-9]')
