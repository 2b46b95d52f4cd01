-- Each run's drill time with time 0 allowed, and whether the report counts it.
-- uses: run_landmarks
SELECT run_id, contact_row, end_row, end_t_s - contact_t_s AS drill_time_s,
       count(*) FILTER (is_marker AND coalesce(row_no < contact_row, true)) AS early_markers,
       CASE WHEN contact_row IS NULL THEN 'no_contact'
            WHEN end_row IS NULL THEN 'no_end'
            WHEN contact_t_s = 0 OR end_t_s = 0 THEN 'zero_time'
            ELSE 'counted' END AS status
FROM clean_samples JOIN run_landmarks USING (run_id)
GROUP BY run_id, contact_row, end_row, contact_t_s, end_t_s
