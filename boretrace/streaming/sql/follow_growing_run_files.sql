-- Every data line of the readable files, with its first byte and whether it is loaded.
-- uses: latest_files, data_lines, ingest_run_files
WITH pieces AS (
    SELECT run_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no,
           len(parts) AS piece_count
    FROM (SELECT run_id, split(text, chr(10)) AS parts FROM latest_files)
), placed AS (
    SELECT *, (sum(length(piece) + 1) OVER so_far - length(piece) - 1)::BIGINT AS start_byte,
           count(*) FILTER (piece NOT IN ('', chr(13))) OVER so_far - 1 AS row_no
    FROM pieces WINDOW so_far AS (PARTITION BY run_id ORDER BY piece_no)
), judged_lines AS (
    SELECT run_id, row_no, layout, start_byte,
           CASE WHEN piece_no = piece_count THEN 'held'
                WHEN reason IS NOT NULL THEN 'bad' ELSE 'ok' END AS status
    FROM data_lines JOIN placed USING (run_id, row_no)
    WHERE piece NOT IN ('', chr(13))
)
SELECT judged_lines.*, t_s, force_n, feed_mm_s, temp1_c, temp2_c, marker
FROM judged_lines
LEFT JOIN (SELECT *, 'ok' AS status FROM ingest_run_files) USING (run_id, row_no, status)
