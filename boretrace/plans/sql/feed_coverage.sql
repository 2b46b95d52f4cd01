-- Per file with a feed column: its force and feed rows, and the times that the feed leaves open.
-- uses: latest_files, ingest_run_files
WITH times AS (
    SELECT run_id, if(force_n IS NULL, NULL, t_s) AS force_at,
           if(feed_mm_s IS NULL, NULL, t_s) AS feed_at
    FROM (SELECT run_id FROM latest_files WHERE layout = 'L6')
    LEFT JOIN ingest_run_files USING (run_id)
)
SELECT run_id, count(force_at) AS force_rows, count(feed_at) AS feed_rows,
       (feed_rows - 1) / nullif(max(feed_at) - min(feed_at), 0) AS feed_hz,
       min(feed_at) - min(force_at) AS lead_s, max(force_at) - max(feed_at) AS trail_s
FROM times
GROUP BY run_id
