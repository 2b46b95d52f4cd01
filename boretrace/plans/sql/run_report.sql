-- The four averages over all listed runs of a specimen and mode.
-- Coarse and fine parts are summed apart, so that the order of the rows cannot tip a half.
-- uses: measure_values
WITH sizes AS (
    SELECT *, count(*) OVER (PARTITION BY specimen, drill_mode) AS run_count FROM runs
), means AS (
    SELECT s.specimen, s.drill_mode, run_count, measure, count(value) = run_count AS complete,
           round_even((sum(value - value % 2 ** -20) + sum(value % 2 ** -20)) / run_count * 100, 0)
               / 100 AS mean
    FROM sizes s LEFT JOIN measure_values USING (run_id)
    GROUP BY s.specimen, s.drill_mode, run_count, measure
)
SELECT specimen, drill_mode, run_count,
       coalesce(max(mean) FILTER (measure = 'max_force_n' AND complete), 'NaN') AS avg_max_force_n,
       coalesce(max(mean) FILTER (measure = 'drill_time_s'), 0) AS avg_drill_time_s,
       coalesce(max(mean) FILTER (measure = 'temp_rise_c'), 0) AS avg_temp_rise_c,
       coalesce(max(mean) FILTER (measure = 'max_temp_c'), 0) AS avg_max_temp_c
FROM means
GROUP BY ALL
