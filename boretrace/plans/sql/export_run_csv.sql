-- The lines that the exported files must hold.
-- uses: clean_samples
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY row_no) AS line_no,
       strftime(started_at, 'output_%Y%m%d_%H%M%S.csv') AS file_name,
       t_s, force_n, if(layout = 'L6', feed_mm_s, NULL) AS feed_mm_s, temp1_c, temp2_c,
       nullif(regexp_replace(marker, '[,"\r\n\x{100}-\x{10FFFF}]', '?', 'g'), '') AS marker
FROM clean_samples JOIN runs USING (run_id)
