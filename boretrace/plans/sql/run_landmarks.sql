-- Each run's contact, its end (the first marker from contact on) and its first marker.
-- uses: clean_samples
WITH contact AS (
    SELECT run_id,
           min(row_no) FILTER (force_n > 0.5) AS contact_row,
           arg_min(t_s, row_no) FILTER (force_n > 0.5) AS contact_t_s
    FROM clean_samples GROUP BY run_id
)
SELECT run_id, contact_row, contact_t_s,
       min(row_no) FILTER (is_marker AND row_no >= contact_row) AS end_row,
       arg_min(t_s, row_no) FILTER (is_marker AND row_no >= contact_row) AS end_t_s,
       min(row_no) FILTER (is_marker) AS breakthrough_row,
       arg_min(t_s, row_no) FILTER (is_marker) AS breakthrough_t_s
FROM clean_samples JOIN contact USING (run_id)
GROUP BY ALL
