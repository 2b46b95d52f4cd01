-- Each run's peaks, landmark times, drill time and temperature rise.
-- uses: run_landmarks
SELECT run_id, max(force_n) AS max_force_n, contact_t_s, end_t_s,
       nullif(end_t_s, 0) - nullif(contact_t_s, 0) AS drill_time_s,
       breakthrough_t_s,
       arg_min(temp1_c, row_no) AS first_temp_c,
       max(temp1_c) AS max_temp_c,
       max(temp1_c) - arg_min(temp1_c, row_no) AS temp_rise_c
FROM clean_samples JOIN run_landmarks USING (run_id)
GROUP BY run_id, contact_t_s, end_t_s, breakthrough_t_s
