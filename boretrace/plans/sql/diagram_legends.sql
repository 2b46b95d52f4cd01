-- The legend of both diagrams of every run file.
-- uses: regulation_diagram, constant_feed_diagram
WITH shown AS (
    SELECT 'regulation_diagram' AS diagram, run_id, list(DISTINCT series) AS names
    FROM regulation_diagram GROUP BY run_id
    UNION ALL
    SELECT 'constant_feed_diagram', run_id, list(DISTINCT series)
    FROM constant_feed_diagram GROUP BY run_id
), entries (place, series, colour, line_style) AS (
    VALUES (1, 'Aksijalna sila', 'black', 'solid'), (2, 'Zadana aksijalna sila', 'black', 'dashed'),
           (3, 'Temperatura uzorka', 'red', 'solid'),
           (4, 'Temperatura prostorije', 'green', 'dashed'),
           (5, 'Posmična brzina', 'blue', 'solid'), (6, 'Detekcija proboja', 'gray', 'dashed')
)
SELECT diagram, run_id, series,
       row_number() OVER (PARTITION BY diagram, run_id ORDER BY place)::INT AS legend_no,
       colour, line_style, list_contains(names, series) AS drawn, if(place = 5, 2, 1) AS panel,
       if(place IN (3, 4), 'right', 'left') AS y_side,
       CASE WHEN place IN (3, 4) THEN 'Temperatura, °C'
            WHEN place = 5 THEN 'Posmična brzina, mm/s'
            ELSE 'Aksijalna sila, N' END AS y_title,
       'Vrijeme, s' AS x_title
FROM shown JOIN entries ON diagram = 'regulation_diagram' OR place NOT IN (2, 5)
