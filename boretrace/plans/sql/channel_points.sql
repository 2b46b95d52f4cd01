-- One value per run, channel and time: that of the last row.
-- uses: channel_series
SELECT run_id, channel, t_s, arg_max(value, row_no) AS value
FROM channel_series
GROUP BY ALL
