-- One row per tick of each axis.
-- uses: chart_axes
SELECT run_id, kind, axis,
       (row_number() OVER (PARTITION BY run_id, kind, axis ORDER BY tick))::INT AS tick_no, tick
FROM (
    SELECT *, 'force' AS axis, unnest(generate_series(force_low, force_high, 10)) AS tick
    FROM chart_axes
    UNION ALL
    SELECT *, 'temperature', unnest(generate_series(temp_low, temp_high, 5)) FROM chart_axes
)
