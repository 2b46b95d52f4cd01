-- The force in each half second against the rate of warming up to eight seconds later.
-- uses: clean_samples
WITH halves AS (
    SELECT run_id, floor(t_s * 2)::BIGINT AS bin, avg(force_n) AS force_n, avg(temp1_c) AS temp1_c
    FROM clean_samples
    GROUP BY ALL
), paired AS (
    SELECT specimen, (later.bin - cause.bin)::INT AS lag, cause.force_n,
           (later.temp1_c - earlier.temp1_c) * 2 AS rate
    FROM halves cause
    JOIN runs USING (run_id)
    JOIN halves later ON later.run_id = cause.run_id AND later.bin - cause.bin BETWEEN 0 AND 16
    JOIN halves earlier ON earlier.run_id = later.run_id AND earlier.bin = later.bin - 1
)
SELECT specimen, lag, lag / 2 AS lag_s, count(*) AS bins,
       covar_pop(rate, force_n) / nullif(stddev_pop(rate) * stddev_pop(force_n), 0) AS correlation,
       covar_pop(rate, force_n) / nullif(var_pop(force_n), 0) AS warming_c_per_ns
FROM paired
WHERE specimen IS NOT NULL AND force_n IS NOT NULL AND rate IS NOT NULL
GROUP BY specimen, lag
