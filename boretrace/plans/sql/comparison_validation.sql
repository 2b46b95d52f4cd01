-- Whether each comparison can be drawn.
-- uses: latest_files
WITH faults AS (
    SELECT comparison_id, count(*) AS pick_count, list(slot ORDER BY slot) = [1, 2, 3] AS three,
           min(slot) FILTER (run_id IS NULL) AS cancelled,
           min(slot) FILTER (folder IS NULL) AS absent,
           min(slot) FILTER (layout IS NULL) AS unreadable
    FROM comparison_picks LEFT JOIN latest_files USING (run_id) GROUP BY comparison_id
)
SELECT comparison_id, pick_count,
       CASE WHEN cancelled IS NOT NULL THEN 'cancelled'
            WHEN NOT three THEN 'not_three'
            WHEN absent IS NOT NULL THEN 'unknown_file'
            WHEN unreadable IS NOT NULL THEN 'unreadable_file'
            ELSE 'ok' END AS status,
       if(status = 'not_three', NULL, coalesce(cancelled, absent, unreadable)) AS bad_slot
FROM faults
