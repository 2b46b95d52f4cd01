-- One row per listed run and measure that it has.
-- uses: run_features
UNPIVOT (
    SELECT runs.*, max_force_n, drill_time_s, temp_rise_c, max_temp_c
    FROM runs JOIN run_features USING (run_id)
) ON max_force_n, drill_time_s, temp_rise_c, max_temp_c INTO NAME measure VALUE value
