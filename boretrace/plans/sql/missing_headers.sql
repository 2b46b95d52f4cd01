-- The columns that each chart job needs and a file lacks.
-- uses: latest_files
WITH lacking AS (
    SELECT run_id, unnest([
        if('Vrijeme (s)' IN headers, NULL, 't_s'),
        if('Aksijalna sila (N)' IN headers, NULL, 'force_n'),
        if('Posmicna brzina (mm/s)' IN headers, NULL, 'feed_mm_s'),
        if('Temperatura Ch1 (°C)' IN headers, NULL, 'temp1_c'),
        if('Temperatura Ch2 (°C)' IN headers, NULL, 'temp2_c'),
        if('Signal OFF Received' IN headers OR 'Signal Received Time' IN headers, NULL, 'marker')
    ]) AS column_name
    FROM (SELECT *, split(lines[1], ',') AS headers FROM latest_files WHERE file_name LIKE '%.csv')
), needs AS (
    SELECT job, unnest(needed) AS column_name
    FROM (VALUES
        ('compare_force', ['t_s', 'force_n', 'marker']),
        ('compare_temperature', ['t_s', 'temp1_c', 'marker']),
        ('constant_feed_diagram', ['t_s', 'force_n', 'temp1_c', 'temp2_c', 'marker']),
        ('regulation_diagram', ['t_s', 'force_n', 'feed_mm_s', 'temp1_c', 'temp2_c', 'marker'])
    ) AS jobs (job, needed)
)
SELECT run_id, job, column_name
FROM lacking JOIN needs USING (column_name)
