-- The run logs of the regulation logger.
-- uses: logged_rows
SELECT launch_id, session_no, row_no, t_s, force_n, feed_mm_s, temp1_c, temp2_c, marker
FROM logged_rows
WHERE logger = 'regulation'
