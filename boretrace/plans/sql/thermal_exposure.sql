-- Time at or above 47 °C and the thermal dose of each run.
-- uses: clean_samples
WITH steps AS (
    SELECT run_id, temp1_c AS c, coalesce(lead(t_s) OVER run - t_s, 0) AS dt,
           row_number() OVER run
               - row_number() OVER (PARTITION BY run_id, temp1_c >= 47 ORDER BY t_s, row_no)
               AS island
    FROM clean_samples WHERE temp1_c IS NOT NULL
    WINDOW run AS (PARTITION BY run_id ORDER BY t_s, row_no)
)
SELECT run_id, max(c) AS max_temp_c, sum(if(c >= 47, dt, 0)) AS hot_s,
       max(if(c >= 47, spell_s, 0)) AS longest_hot_s,
       sum(if(dt > 0, dt / 60 * pow(if(c >= 43, 0.5, 0.25), 43 - c), 0)) AS dose_min
FROM (SELECT *, sum(dt) OVER (PARTITION BY run_id, c >= 47, island) AS spell_s FROM steps)
GROUP BY run_id
