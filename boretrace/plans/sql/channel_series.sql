-- One row per reading, numbered per run and channel.
-- uses: clean_samples
SELECT run_id, channel,
       row_number() OVER (PARTITION BY run_id, channel ORDER BY row_no) AS point_no,
       row_no, t_s, value
FROM (UNPIVOT clean_samples ON force_n, feed_mm_s, temp1_c, temp2_c INTO NAME channel VALUE value)
