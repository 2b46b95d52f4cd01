-- The force from three seconds after breakthrough, per rig.
-- uses: run_landmarks
SELECT rig_id, count(DISTINCT run_id) AS run_count, count(*) AS readings,
       quantile_cont(force_n, 0.01) AS p01_n, quantile_cont(force_n, 0.5) AS p50_n,
       quantile_cont(force_n, 0.99) AS p99_n, avg((force_n > 0.5)::INT) AS false_contact_share
FROM clean_samples JOIN run_landmarks USING (run_id)
WHERE force_n IS NOT NULL AND row_no > breakthrough_row AND t_s >= breakthrough_t_s + 3
GROUP BY rig_id
