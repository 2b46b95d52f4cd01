-- Per run: how its archived rows and those of its file pair up. The audit adds both digests.
-- uses: clean_samples, latest_files, ingest_run_files
WITH paired AS (
    SELECT run_id, row_no,
           CASE WHEN a.t_s IS NULL THEN 'added' WHEN f.t_s IS NULL THEN 'archive_only'
                WHEN (a.t_s, a.force_n, a.feed_mm_s, a.temp1_c, a.temp2_c, a.marker)
                     IS DISTINCT FROM (f.t_s, f.force_n, f.feed_mm_s, f.temp1_c, f.temp2_c, f.marker)
                THEN 'changed' ELSE 'same' END AS kind
    FROM clean_samples a FULL JOIN ingest_run_files f USING (run_id, row_no)
    UNION ALL SELECT run_id, NULL, 'file' FROM latest_files WHERE layout IS NOT NULL
), counted AS (
    SELECT run_id, bool_or(kind = 'file') AS has_file,
           count(*) FILTER (kind = 'same') AS same_rows,
           count(*) FILTER (kind = 'changed') AS changed_rows,
           count(*) FILTER (kind = 'added') AS added_rows,
           count(*) FILTER (kind = 'archive_only') AS archive_only_rows,
           min(row_no) FILTER (kind <> 'same') AS first_diff_row
    FROM paired GROUP BY run_id
)
SELECT run_id,
       CASE WHEN NOT has_file THEN 'archive_only'
            WHEN same_rows + changed_rows + archive_only_rows = 0 THEN 'file_only'
            WHEN changed_rows + archive_only_rows > 0 THEN 'conflict'
            WHEN added_rows > 0 THEN 'extended' ELSE 'same' END AS status,
       * EXCLUDE (run_id, has_file)
FROM counted
