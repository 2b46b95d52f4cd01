-- The time from the collapse of the force to the end marker.
-- uses: hole_forces
WITH peaks AS (
    SELECT run_id, max(force_n) AS peak_n FROM hole_forces GROUP BY run_id
), strong AS (
    SELECT run_id, peak_n, end_t_s, max(row_no) AS strong_row
    FROM hole_forces JOIN peaks USING (run_id) WHERE force_n >= peak_n / 2 GROUP BY ALL
)
SELECT run_id, peak_n,
       arg_min(t_s, row_no) FILTER (row_no > strong_row AND force_n < peak_n / 2) AS drop_t_s,
       end_t_s, end_t_s - drop_t_s AS lag_s
FROM clean_samples JOIN strong USING (run_id)
GROUP BY run_id, peak_n, end_t_s
