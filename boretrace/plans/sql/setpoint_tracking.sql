-- How each regulated run holds 40 N.
-- uses: hole_forces
WITH readings AS (
    SELECT hole_forces.*,
           row_no BETWEEN min(row_no) FILTER (force_n >= 36) OVER run
                      AND max(row_no) FILTER (force_n >= 36) OVER run AS held
    FROM hole_forces JOIN runs USING (run_id) WHERE layout = 'L6'
    WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, greatest(max(force_n) - 40, 0) AS overshoot_n, count(*) FILTER (held) AS held_rows,
       arg_min(t_s - contact_t_s, row_no) FILTER (held) AS rise_time_s,
       avg(force_n - 40) FILTER (held) AS mean_error_n,
       sqrt(avg((force_n - 40) ** 2) FILTER (held)) AS rms_error_n,
       avg((force_n BETWEEN 38 AND 42)::INT) FILTER (held) AS in_band_share
FROM readings
GROUP BY run_id
