-- The lines of every pick of a valid comparison, with the slot's style.
-- uses: comparison_validation, ingest_run_files
SELECT *,
       ['Teleća lopatična kost', 'PETG materijal', 'Sawbones sintetska kost'][slot] AS label,
       ['red', 'black', 'green'][slot] AS colour,
       marker = 'False Signal Received' AS is_marker
FROM comparison_picks
JOIN comparison_validation USING (comparison_id) JOIN ingest_run_files USING (run_id)
WHERE status = 'ok'
