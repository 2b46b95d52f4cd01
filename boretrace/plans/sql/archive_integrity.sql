-- The run list against the stored samples.
WITH lines AS (SELECT *, count(*) AS copies FROM run_samples GROUP BY ALL)
SELECT run_id, count(started_at) > 0 AS listed, count(row_no) AS row_count,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
       coalesce(max(row_no), 0) - count(row_no) AS lost_rows,
       count(*) FILTER (isnan(force_n) OR isnan(feed_mm_s) OR isnan(temp1_c) OR isnan(temp2_c))
           AS nan_rows,
       count(*) FILTER (marker = 'False Signal Received') AS marker_rows,
       count(*) FILTER (marker <> 'False Signal Received') AS other_text_rows,
       count(*) FILTER (
           if(NOT isnan(force_n), 1, 0) + if(NOT isnan(temp1_c) OR NOT isnan(temp2_c), 1, 0)
               + if(marker IS NOT NULL, 1, 0) >= 2
       ) AS mixed_rows
FROM runs FULL JOIN lines USING (run_id)
GROUP BY run_id
