-- The readings that are not past their run's horizon.
-- uses: channel_series, common_horizon
SELECT run_id, channel, row_no, t_s, value
FROM channel_series JOIN common_horizon USING (run_id)
WHERE t_s <= horizon_t_s
