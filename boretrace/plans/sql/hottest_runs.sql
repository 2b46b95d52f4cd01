-- The ten hottest runs per specimen and mode.
-- uses: run_features
SELECT run_id, specimen, drill_mode, (row_number() OVER ranking)::INT AS place,
       rig_id, started_at, max_temp_c, max_force_n
FROM runs JOIN run_features USING (run_id)
WHERE max_temp_c IS NOT NULL
WINDOW ranking AS (PARTITION BY specimen, drill_mode ORDER BY max_temp_c DESC, run_id)
QUALIFY place <= 10
