-- The run logs of the constant-feed logger.
-- uses: logged_rows
SELECT launch_id, session_no, row_no, t_s, force_n, temp1_c, temp2_c, marker
FROM logged_rows
WHERE logger = 'constant'
