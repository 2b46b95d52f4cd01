-- The force readings from contact to end inclusive.
-- uses: run_landmarks
SELECT *
FROM clean_samples JOIN run_landmarks USING (run_id)
WHERE row_no BETWEEN contact_row AND end_row AND force_n IS NOT NULL
