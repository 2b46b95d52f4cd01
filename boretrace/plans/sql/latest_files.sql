-- Each file's highest revision, with its non-empty lines and, if it is readable, its layout.
-- A blob prints its odd bytes as \xNN. Rewriting those as percent-encoded UTF-8 decodes Latin-1.
WITH decoded AS (
    SELECT *,
           (content::VARCHAR).replace('%', '%25')
               .regexp_replace('\\x([0-7])', '%\1', 'g')
               .regexp_replace('\\x([89AB])', '%C2%\1', 'g')
               .replace('\xC', '%C3%8').replace('\xD', '%C3%9')
               .replace('\xE', '%C3%A').replace('\xF', '%C3%B').url_decode() AS text
    FROM run_files
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY revision DESC) = 1
), cut AS (
    SELECT *,
           [regexp_replace(x, '\r$', '') FOR x IN split(text, chr(10)) IF x NOT IN ('', chr(13))]
               AS lines
    FROM decoded
)
SELECT *,
       CASE if(file_name LIKE '%.csv', lines[1], NULL)
           WHEN 'Vrijeme (s),Aksijalna sila (N),'
                || 'Temperatura Ch1 (°C),Temperatura Ch2 (°C),Signal OFF Received' THEN 'L5'
           WHEN 'Vrijeme (s),Aksijalna sila (N),Posmicna brzina (mm/s),'
                || 'Temperatura Ch1 (°C),Temperatura Ch2 (°C),Signal Received Time' THEN 'L6'
       END AS layout
FROM cut
