-- Rates, gaps and late rows per run and channel.
-- uses: channel_series
WITH lags AS (
    SELECT run_id, row_no, max(t_s) OVER (PARTITION BY run_id ORDER BY row_no) - t_s AS lag_s
    FROM clean_samples
), gaps AS (
    SELECT *, t_s - lag(t_s) OVER (PARTITION BY run_id, channel ORDER BY row_no) AS gap
    FROM channel_series
)
SELECT run_id, channel, count(*) AS readings, count(*) FILTER (gap < 0) AS backward_steps,
       count(*) FILTER (gap >= 0) / nullif(sum(gap) FILTER (gap >= 0), 0) AS rate_hz,
       median(gap) FILTER (gap >= 0) AS median_gap_s, max(gap) FILTER (gap >= 0) AS max_gap_s,
       count(*) FILTER (lag_s > 0) AS late_readings, max(lag_s) AS max_lag_s
FROM gaps JOIN lags USING (run_id, row_no)
GROUP BY ALL
