-- Each force reading with the other channels as of its time.
-- uses: channel_points
SELECT s.run_id, s.row_no, s.t_s, s.force_n,
       a.value AS temp1_c, b.value AS temp2_c, c.value AS feed_mm_s, s.t_s - a.t_s AS temp1_age_s
FROM clean_samples s
ASOF LEFT JOIN (FROM channel_points WHERE channel = 'temp1_c') a
    ON s.run_id = a.run_id AND s.t_s >= a.t_s
ASOF LEFT JOIN (FROM channel_points WHERE channel = 'temp2_c') b
    ON s.run_id = b.run_id AND s.t_s >= b.t_s
ASOF LEFT JOIN (FROM channel_points WHERE channel = 'feed_mm_s') c
    ON s.run_id = c.run_id AND s.t_s >= c.t_s
WHERE s.force_n IS NOT NULL
