-- The samples without spikes, tare offsets and frozen probe readings.
-- uses: force_spikes, stuck_thermocouples
WITH mended AS (
    SELECT s.*, median_n, coalesce(median_n, s.force_n) AS mended_n,
           min(row_no) FILTER (coalesce(median_n, s.force_n) > 0.5) OVER (PARTITION BY run_id)
               AS contact_row,
           coalesce((SELECT list(channel) FROM stuck_thermocouples f
                     WHERE f.run_id = s.run_id AND s.row_no > first_row AND s.row_no <= last_row
                       AND if(channel = 'temp1_c', s.temp1_c, s.temp2_c) IS NOT NULL),
                    []) AS frozen
    FROM clean_samples s LEFT JOIN force_spikes USING (run_id, row_no)
), offsets AS (
    SELECT run_id, coalesce(median(mended_n) FILTER (row_no < contact_row), 0) AS offset_n
    FROM mended GROUP BY run_id
)
SELECT run_id, row_no, rig_id, t_s, mended_n - offset_n AS force_n, feed_mm_s,
       if('temp1_c' IN frozen, NULL, temp1_c) AS temp1_c,
       if('temp2_c' IN frozen, NULL, temp2_c) AS temp2_c,
       marker, offset_n, median_n IS NOT NULL AS spike_replaced, len(frozen) > 0 AS temp_removed
FROM mended JOIN offsets USING (run_id)
