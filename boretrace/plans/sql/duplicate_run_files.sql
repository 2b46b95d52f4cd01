-- Readable files with data whose bytes equal another's.
-- uses: latest_files
SELECT run_id,
       first_value(run_id) OVER (PARTITION BY content ORDER BY uploaded_at, run_id)
           AS original_run_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       count(*) OVER (PARTITION BY content, folder) - 1 AS in_same_folder
FROM latest_files
WHERE layout IS NOT NULL AND len(lines) > 1
QUALIFY group_size > 1
