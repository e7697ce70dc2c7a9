-- Rows under batch month 201907 of the event lake after landing that month twice.
SELECT GLOBALEVENTID, SQLDATE, DATEADDED,
       TRY_CAST(nullif(substr(SQLDATE, 1, 4), '') AS INTEGER) AS Year,
       TRY_CAST(nullif(substr(SQLDATE, 5, 2), '') AS INTEGER) AS Month,
       TRY_CAST(nullif(substr(SQLDATE, 7, 2), '') AS INTEGER) AS Day,
       201907 AS batch_month
FROM news_events WHERE starts_with(DATEADDED, '201907')
