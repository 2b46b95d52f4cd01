-- Each rig's latest signal, force and temperature.
-- uses: feed_messages
SELECT rig_id, site, last_signal, signal_at, raw_z, force_at, temp_c, temp_at
FROM (SELECT DISTINCT rig_id FROM feed_messages WHERE feed <> 'feed_packets')
LEFT JOIN rigs USING (rig_id)
LEFT JOIN (
    SELECT DISTINCT ON (rig_id) rig_id, if(hex(code) = '0100', 'on', 'off') AS last_signal,
           arrived_at AS signal_at
    FROM control_signals WHERE hex(code) IN ('0100', '0000')
    ORDER BY arrived_at DESC, launch_id DESC, seq DESC
) USING (rig_id)
LEFT JOIN (
    SELECT DISTINCT ON (rig_id) rig_id, axes[3] AS raw_z, arrived_at AS force_at
    FROM force_readings WHERE axes[3] IS NOT NULL
    ORDER BY arrived_at DESC, launch_id DESC, seq DESC
) USING (rig_id)
LEFT JOIN (
    SELECT DISTINCT ON (rig_id) rig_id, ch1_c::DOUBLE AS temp_c, arrived_at AS temp_at
    FROM temp_readings WHERE NOT isnan(ch1_c)
    ORDER BY arrived_at DESC, launch_id DESC, seq DESC
) USING (rig_id)
