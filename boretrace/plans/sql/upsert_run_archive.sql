-- The archive after the readable files have replaced or joined its runs.
-- uses: clean_samples, ingest_run_files
WITH readable AS (
    SELECT run_id, layout FROM latest_files WHERE layout IS NOT NULL
), merged AS (
    SELECT run_id, row_no, force_n, marker FROM clean_samples ANTI JOIN readable USING (run_id)
    UNION ALL
    SELECT run_id, row_no, force_n, marker FROM ingest_run_files
)
SELECT run_id,
       if(layout IS NULL, 'kept', if(had IS NULL, 'inserted', 'replaced')) AS action,
       coalesce(had, 0) AS rows_before, count(row_no) AS row_count, max(row_no) AS last_row_no,
       max(force_n) AS max_force_n,
       count(*) FILTER (marker = 'False Signal Received') AS marker_count
FROM (SELECT run_id, count(*) AS had FROM clean_samples GROUP BY run_id)
FULL JOIN readable USING (run_id) LEFT JOIN merged USING (run_id)
GROUP BY ALL
