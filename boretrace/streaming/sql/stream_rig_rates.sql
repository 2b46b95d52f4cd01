-- Good and faulty readings per rig and ten seconds.
WITH readings AS (
    SELECT DISTINCT launch_id, seq, rig_id, arrived_at, axes[3] IS NOT NULL AS force_ok
    FROM force_readings
    UNION ALL BY NAME
    SELECT DISTINCT launch_id, seq, rig_id, arrived_at,
           coalesce(NOT isnan(ch1_c) AND NOT isnan(ch2_c), false) AS temp_ok
    FROM temp_readings
)
SELECT rig_id, time_bucket(INTERVAL 10 SECONDS, arrived_at) AS window_start,
       count(*) FILTER (force_ok) / 10 AS force_hz, count(*) FILTER (NOT force_ok) AS bad_force,
       count(*) FILTER (temp_ok) / 10 AS temp_hz, count(*) FILTER (NOT temp_ok) AS bad_temp
FROM readings
GROUP BY ALL
