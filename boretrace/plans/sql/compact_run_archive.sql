-- What the archive holds for each start date.
-- uses: clean_samples
SELECT started_at::DATE AS start_date, count(DISTINCT run_id) AS run_count, count(*) AS row_count,
       count(force_n) AS force_rows,
       count(*) FILTER (temp1_c IS NOT NULL OR temp2_c IS NOT NULL) AS temp_rows,
       count(*) FILTER (is_marker) AS marker_rows
FROM clean_samples LEFT JOIN runs USING (run_id)
GROUP BY ALL
