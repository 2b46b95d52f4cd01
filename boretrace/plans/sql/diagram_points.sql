-- The points up to the horizon and the breakthrough line, of the files that can be drawn.
-- uses: ingest_run_files
WITH cells AS (
    UNPIVOT ingest_run_files
    ON force_n AS 'Aksijalna sila', temp1_c AS 'Temperatura uzorka',
       temp2_c AS 'Temperatura prostorije', feed_mm_s AS 'Posmična brzina'
    INTO NAME series VALUE value
), shown AS (
    SELECT run_id, layout, series, row_no, t_s, value
    FROM cells WINDOW run AS (PARTITION BY run_id)
    QUALIFY t_s <= arg_max(t_s, row_no) FILTER (series = 'Temperatura uzorka') OVER run
        AND t_s <= arg_max(t_s, row_no) FILTER (series = 'Temperatura prostorije') OVER run
    UNION ALL
    SELECT run_id, layout, 'Detekcija proboja', min(row_no), arg_min(t_s, row_no), NULL
    FROM ingest_run_files WHERE marker = 'False Signal Received' GROUP BY run_id, layout
)
SELECT *,
       CASE WHEN series = 'Aksijalna sila' THEN 'force' WHEN series LIKE 'Temp%' THEN 'temp' END
           AS axis
FROM shown
WINDOW run AS (PARTITION BY run_id)
QUALIFY bool_or(series = 'Aksijalna sila') OVER run
    AND bool_or(series = 'Temperatura uzorka') OVER run
