-- The forces that arrived during each temperature read.
-- uses: tare_force
SELECT t.launch_id, t.seq, if(isnan(ch1_c), NULL, ch1_c::DOUBLE) AS temp1_c,
       count(force_n) AS force_count, avg(force_n) AS mean_force_n, max(force_n) AS max_force_n
FROM (SELECT DISTINCT * FROM temp_readings) t
LEFT JOIN tare_force f
    ON f.launch_id = t.launch_id AND f.arrived_at BETWEEN t.asked_at AND t.arrived_at
GROUP BY ALL
