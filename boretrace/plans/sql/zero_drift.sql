-- How each rig's zero moves.
-- uses: first_readings
WITH zeros AS (
    SELECT *, zero_counts / 1000000 AS zero_n, abs(zero_n - lag(zero_n) OVER rig) AS jump,
           (epoch_us(started_at) - epoch_us(first_value(started_at) OVER rig)) / 86400e6 AS days
    FROM logger_launches JOIN first_readings USING (launch_id) WHERE zero_counts IS NOT NULL
    WINDOW rig AS (PARTITION BY rig_id ORDER BY started_at, launch_id)
)
SELECT rig_id, count(*) AS launch_count,
       first(zero_n ORDER BY started_at, launch_id) AS first_zero_n,
       last(zero_n ORDER BY started_at, launch_id) AS last_zero_n,
       max(jump) AS max_jump_n,
       if(max(days) > 0, regr_slope(zero_n, days), NULL) AS drift_n_per_day
FROM zeros
GROUP BY rig_id
