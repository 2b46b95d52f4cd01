-- The run logs of both loggers.
-- uses: logged_rows
SELECT launch_id, session_no, row_no, rig_id, start_at::DATE AS start_date,
       if(logger = 'constant', 'L5', 'L6') AS layout,
       t_s, force_n, feed_mm_s, temp1_c, temp2_c, marker
FROM logged_rows
