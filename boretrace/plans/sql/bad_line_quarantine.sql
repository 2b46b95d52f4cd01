-- The bad lines, with the cell at fault.
-- uses: data_lines
SELECT run_id, row_no, reason,
       (CASE reason WHEN 'too_many_cells' THEN width + 1 WHEN 'no_time' THEN 1 ELSE odd END)::INT
           AS cell_no,
       line
FROM data_lines
WHERE reason IS NOT NULL
