-- The series of each six-column file's diagram, with the setpoint.
-- uses: diagram_points
SELECT run_id, series, row_no, t_s, value,
       CASE axis WHEN 'force' THEN floor(min(value) OVER same_axis / 10) * 10
                 WHEN 'temp' THEN greatest(20, floor(min(value) OVER same_axis / 5) * 5)
       END AS axis_low,
       CASE axis WHEN 'force' THEN floor(max(value) OVER same_axis / 10) * 10 + 10
                 WHEN 'temp' THEN floor(max(value) OVER same_axis / 5) * 5 + 5
       END AS axis_high
FROM diagram_points WHERE layout = 'L6'
WINDOW same_axis AS (PARTITION BY run_id, axis)
UNION ALL
SELECT DISTINCT run_id, 'Zadana aksijalna sila', 0, NULL, 40, NULL, NULL
FROM diagram_points WHERE layout = 'L6'
