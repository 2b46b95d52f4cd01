-- Each run's force before contact against the rig's twenty runs before it.
-- uses: run_landmarks
WITH baselines AS (
    SELECT run_id, avg(force_n) AS baseline_n
    FROM clean_samples JOIN run_landmarks USING (run_id)
    WHERE row_no < contact_row AND force_n IS NOT NULL GROUP BY run_id
)
SELECT run_id, rig_id, baseline_n, (count(*) OVER history)::INT AS history_runs,
       if(history_runs >= 5, avg(baseline_n) OVER history, NULL) AS centre_n,
       if(history_runs >= 5, stddev_samp(baseline_n) OVER history, NULL) AS spread_n,
       coalesce(abs(baseline_n - centre_n) > 3 * spread_n + 1e-12, false) AS alarm
FROM baselines JOIN runs USING (run_id)
WINDOW history AS (
    PARTITION BY rig_id ORDER BY started_at, run_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
