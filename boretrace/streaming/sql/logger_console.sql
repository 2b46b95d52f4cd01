-- Every line that the loggers print.
-- uses: zero_reference, live_echo
WITH running AS (
    FROM logger_launches JOIN zero_reference USING (launch_id, rig_id) WHERE status = 'ok'
), sessions AS (
    FROM control_sessions JOIN running USING (launch_id)
)
SELECT launch_id, 'refused' AS kind, 0 AS item_no, read_at AS printed_at,
       'Error: Unable to read initial Z-force' AS line
FROM zero_reference WHERE status = 'refused'
UNION
SELECT launch_id, if(is_on, 'on', 'off'), seq, effect_at,
       if(is_on, 'PLC Start Logging Signal Received (True)',
          'PLC Stop Logging Signal Received (False)')
FROM control_signal_effects JOIN running USING (launch_id)
UNION
SELECT launch_id, 'opened', session_no, start_at,
       strftime(start_at, 'Logging data to output_%Y%m%d_%H%M%S.csv')
FROM sessions
UNION
SELECT launch_id, 'closed', session_no, end_at, 'Finalizing CSV logging...'
FROM sessions WHERE end_at IS NOT NULL
UNION
SELECT launch_id, 'force', seq, arrived_at, line
FROM live_echo JOIN force_readings USING (launch_id, seq)
UNION
SELECT launch_id, 'bad_packet', seq, arrived_at, 'Error: Invalid hex data length.'
FROM sessions JOIN feed_packets USING (launch_id)
WHERE logger = 'regulation' AND octet_length(payload) NOT IN (0, 4)
  AND arrived_at >= start_at AND arrived_at < coalesce(end_at, 'infinity')
