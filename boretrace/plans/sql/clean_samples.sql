-- Each stored sample once, with NaN as null.
SELECT DISTINCT run_id, row_no, rig_id, t_s,
       if(isnan(force_n), NULL, force_n) AS force_n,
       if(isnan(feed_mm_s), NULL, feed_mm_s) AS feed_mm_s,
       if(isnan(temp1_c), NULL, temp1_c) AS temp1_c,
       if(isnan(temp2_c), NULL, temp2_c) AS temp2_c,
       marker,
       coalesce(marker = 'False Signal Received', false) AS is_marker
FROM run_samples
