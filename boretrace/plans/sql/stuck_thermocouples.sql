-- Stretches of at least ten equal temperature readings.
-- uses: channel_series
SELECT run_id, channel, min(row_no) AS first_row, max(row_no) AS last_row, count(*) AS readings,
       value AS value_c, arg_max(t_s, row_no) - arg_min(t_s, row_no) AS duration_s
FROM (
    SELECT *,
           point_no - row_number() OVER (PARTITION BY run_id, channel, value ORDER BY row_no)
               AS island
    FROM channel_series WHERE channel LIKE 'temp%'
)
GROUP BY run_id, channel, value, island
HAVING count(*) >= 10
