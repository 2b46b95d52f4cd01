-- The heat peak against the breakthrough.
-- uses: run_landmarks
SELECT run_id,
       last(temp1_c ORDER BY t_s, row_no) FILTER (t_s <= breakthrough_t_s) AS temp_at_break_c,
       max(temp1_c) AS peak_c,
       first(t_s ORDER BY temp1_c DESC, t_s, row_no) - breakthrough_t_s AS peak_lag_s,
       peak_c - temp_at_break_c AS extra_rise_c,
       max(t_s) - breakthrough_t_s AS tail_s,
       last(temp1_c ORDER BY t_s, row_no) >= peak_c - 0.25 AS ended_near_peak
FROM clean_samples JOIN run_landmarks USING (run_id)
WHERE temp1_c IS NOT NULL AND breakthrough_t_s IS NOT NULL
GROUP BY run_id, breakthrough_t_s
