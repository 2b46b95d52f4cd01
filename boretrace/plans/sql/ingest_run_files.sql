-- The good lines, with their cells by name.
-- uses: data_lines
SELECT run_id, row_no, layout, numbers[1] AS t_s, numbers[2] AS force_n,
       if(layout = 'L6', numbers[3], NULL) AS feed_mm_s,
       numbers[width - 2] AS temp1_c, numbers[width - 1] AS temp2_c, cells[width] AS marker
FROM data_lines
WHERE reason IS NULL
