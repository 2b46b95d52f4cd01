-- Force and temperature in each run's approach, drilling and tail.
-- uses: run_landmarks
SELECT run_id,
       CASE WHEN contact_row IS NULL OR row_no < contact_row THEN 'approach'
            WHEN row_no > end_row THEN 'tail'
            ELSE 'drilling' END AS phase,
       count(*) AS row_count, min(t_s) AS from_t_s, max(t_s) AS to_t_s,
       avg(force_n) AS mean_force_n, max(force_n) AS max_force_n, max(temp1_c) AS max_temp_c
FROM clean_samples JOIN run_landmarks USING (run_id)
GROUP BY ALL
