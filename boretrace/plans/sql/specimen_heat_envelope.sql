-- Temperature above the room by second around breakthrough.
-- uses: run_landmarks
SELECT specimen, offset_s, count(*) AS run_count, avg(excess) AS mean_excess_c,
       stddev_samp(excess) AS stddev_excess_c, max(excess) AS max_excess_c
FROM (
    SELECT run_id, floor(t_s - breakthrough_t_s)::BIGINT AS offset_s,
           avg(temp1_c - temp2_c) AS excess
    FROM clean_samples JOIN run_landmarks USING (run_id) GROUP BY ALL
) JOIN runs USING (run_id)
WHERE specimen IS NOT NULL AND offset_s IS NOT NULL AND excess IS NOT NULL
GROUP BY ALL
