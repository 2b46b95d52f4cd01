-- Where each run's diagrams end, and the force on either side.
-- uses: clean_samples
WITH ends AS (
    SELECT run_id,
           arg_max(t_s, row_no) FILTER (temp1_c IS NOT NULL) AS temp1_last_t_s,
           arg_max(t_s, row_no) FILTER (temp2_c IS NOT NULL) AS temp2_last_t_s,
           CASE WHEN temp1_last_t_s <= temp2_last_t_s THEN temp1_last_t_s
                WHEN temp1_last_t_s > temp2_last_t_s THEN temp2_last_t_s END AS horizon_t_s
    FROM clean_samples GROUP BY run_id
)
SELECT run_id, temp1_last_t_s, temp2_last_t_s, horizon_t_s,
       if(horizon_t_s IS NULL, NULL, count(force_n) FILTER (t_s <= horizon_t_s)) AS kept_force_rows,
       if(horizon_t_s IS NULL, NULL, count(force_n) FILTER (t_s > horizon_t_s)) AS cut_force_rows,
       max(force_n) FILTER (t_s <= horizon_t_s) AS kept_max_force_n,
       max(force_n) FILTER (t_s > horizon_t_s) AS cut_max_force_n
FROM clean_samples JOIN ends USING (run_id)
GROUP BY run_id, temp1_last_t_s, temp2_last_t_s, horizon_t_s
