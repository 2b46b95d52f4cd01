-- The series of each file's diagram on a shared upper bound.
-- uses: diagram_points
SELECT run_id, series, row_no, t_s, value,
       CASE axis WHEN 'force' THEN floor(min(value) OVER same_axis / 10) * 10
                 WHEN 'temp' THEN greatest(20, floor(min(value) OVER same_axis / 10) * 10)
       END AS axis_low,
       if(axis IS NULL, NULL, floor(max(value) OVER (PARTITION BY run_id) / 10) * 10 + 10)
           AS axis_high
FROM diagram_points WHERE series <> 'Posmična brzina'
WINDOW same_axis AS (PARTITION BY run_id, axis)
