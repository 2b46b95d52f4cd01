-- The stretches of at least five loaded readings in interval runs.
-- uses: channel_series
WITH loaded AS (
    SELECT channel_series.*,
           point_no - row_number() OVER (PARTITION BY run_id ORDER BY point_no) AS island
    FROM channel_series JOIN runs USING (run_id)
    WHERE drill_mode = 'interval' AND channel = 'force_n' AND value > 0.5
), pecks AS (
    SELECT run_id, island, count(*) AS readings, arg_min(t_s, row_no) AS start_t_s,
           arg_max(t_s, row_no) AS end_t_s, max(value) AS max_force_n
    FROM loaded GROUP BY ALL HAVING count(*) >= 5
)
SELECT run_id, (row_number() OVER run)::INT AS peck_no, readings, start_t_s, end_t_s, max_force_n,
       start_t_s - lag(end_t_s) OVER run AS rest_s
FROM pecks
WINDOW run AS (PARTITION BY run_id ORDER BY island)
