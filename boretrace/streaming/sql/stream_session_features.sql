-- The run measures of each session's log.
-- uses: logged_rows
WITH contacts AS (
    SELECT *,
           min(row_no) FILTER (force_n > 0.5) OVER (PARTITION BY launch_id, session_no)
               AS contact_row
    FROM logged_rows
)
SELECT launch_id, session_no, if(s.off_at IS NULL, 'open', 'closed') AS state, s.start_at, end_at,
       count(row_no) AS row_count, max(force_n) AS max_force_n,
       nullif(max(t_s) FILTER (marker IS NOT NULL AND row_no >= contact_row), 0)
           - nullif(max(t_s) FILTER (row_no = contact_row), 0) AS drill_time_s,
       max(temp1_c) AS max_temp_c, max(temp1_c) - arg_min(temp1_c, row_no) AS temp_rise_c
FROM control_sessions s JOIN logger_launches USING (launch_id) JOIN first_readings USING (launch_id)
LEFT JOIN contacts USING (launch_id, session_no)
WHERE zero_counts IS NOT NULL
GROUP BY ALL
