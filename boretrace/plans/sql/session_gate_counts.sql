-- Messages in a session, in its tail and outside.
-- uses: feed_messages, control_sessions
SELECT rig_id, feed,
       count(start_at) FILTER (off_at IS NULL OR arrived_at < off_at) AS active_rows,
       count(*) FILTER (arrived_at >= off_at) AS tail_rows,
       count(*) FILTER (start_at IS NULL) AS idle_rows
FROM feed_messages m
LEFT JOIN control_sessions s ON s.launch_id = m.launch_id AND arrived_at >= start_at
    AND arrived_at < coalesce(end_at, 'infinity')
WHERE feed <> 'control_signals'
GROUP BY ALL
