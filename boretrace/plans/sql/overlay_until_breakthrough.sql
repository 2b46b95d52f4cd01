-- Force and specimen temperature of labelled runs up to the first marker's time.
-- uses: channel_series, run_landmarks
SELECT run_id, channel, row_no, specimen, t_s, value
FROM channel_series JOIN run_landmarks USING (run_id) JOIN runs USING (run_id)
WHERE specimen IS NOT NULL AND channel IN ('force_n', 'temp1_c')
  AND coalesce(t_s <= breakthrough_t_s, true)
