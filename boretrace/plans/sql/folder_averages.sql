-- The averages report per folder, with columns taken by position and by name.
-- uses: data_lines
WITH readings AS (
    SELECT *, unnest([true, false]) AS by_position,
           min(row_no) FILTER (numbers[2] > 0.5) OVER (PARTITION BY run_id) AS contact_row
    FROM data_lines WHERE reason IS NULL
), measures AS (
    SELECT run_id, by_position, max(numbers[2]) AS peak,
           max(numbers[if(by_position, 3, width - 2)]) AS heat,
           heat - arg_min(numbers[if(by_position, 3, width - 2)], row_no) AS rise,
           nullif(arg_min(numbers[1], row_no) FILTER (
               cells[if(by_position, 5, width)] = 'False Signal Received' AND row_no >= contact_row
           ), 0) - nullif(max(numbers[1]) FILTER (row_no = contact_row), 0) AS drilled
    FROM readings GROUP BY run_id, by_position
), files AS (
    SELECT *, count(layout) OVER (PARTITION BY folder, by_position) AS file_count,
           unnest(['peak', 'drilled', 'rise', 'heat']) AS measure,
           unnest([peak, drilled, rise, heat]) AS value
    FROM (SELECT run_id, folder, layout, unnest([true, false]) AS by_position FROM latest_files)
    LEFT JOIN measures USING (run_id, by_position)
), means AS (
    SELECT by_position, folder, file_count, measure, count(value) < file_count AS incomplete,
           coalesce(sum(value - value % 2 ** -20) + sum(value % 2 ** -20), 0) AS total,
           round_even(total / greatest(file_count, 1) * 100, 0) / 100 AS mean
    FROM files GROUP BY by_position, folder, file_count, measure
)
SELECT by_position, folder, file_count,
       max(if(incomplete, 'NaN', mean)) FILTER (measure = 'peak') AS avg_max_force_n,
       max(mean) FILTER (measure = 'drilled') AS avg_drill_time_s,
       max(mean) FILTER (measure = 'rise') AS avg_temp_rise_c,
       max(mean) FILTER (measure = 'heat') AS avg_max_temp_c
FROM means
GROUP BY ALL
