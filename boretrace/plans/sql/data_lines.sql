-- The data lines of the readable files: their cells, their numbers, and why they are bad.
-- uses: latest_files
WITH numbered AS (
    SELECT run_id, layout, if(layout = 'L5', 5, 6) AS width, unnest(lines[2:]) AS line,
           generate_subscripts(lines[2:], 1) AS row_no
    FROM latest_files WHERE layout IS NOT NULL
), cut AS (
    SELECT *,
           [if(x IN ('', 'nan', '-nan', 'NaN', '-NaN', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A',
                     '#N/A N/A', 'null', 'NULL', 'None', '1.#IND', '-1.#IND', '1.#QNAN',
                     '-1.#QNAN'), NULL, x) FOR x IN split(line, ',')] AS cells
    FROM numbered
), typed AS (
    SELECT *,
           [if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL) FOR x IN cells]
               AS numbers
    FROM cut
), judged AS (
    SELECT *, [i FOR i IN range(1, width) IF cells[i] IS NOT NULL AND numbers[i] IS NULL][1] AS odd
    FROM typed
)
SELECT *,
       CASE WHEN len(cells) > width THEN 'too_many_cells'
            WHEN cells[1] IS NULL THEN 'no_time'
            WHEN odd IS NOT NULL THEN 'bad_number' END AS reason
FROM judged
