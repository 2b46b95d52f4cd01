-- The distinct messages of all four feeds, with how often each is stored.
SELECT feed, launch_id, seq, rig_id, arrived_at, count(*) AS copies
FROM (
    SELECT *, 'force_readings' AS feed FROM force_readings
    UNION ALL BY NAME SELECT *, 'temp_readings' AS feed FROM temp_readings
    UNION ALL BY NAME SELECT *, 'feed_packets' AS feed FROM feed_packets
    UNION ALL BY NAME SELECT *, 'control_signals' AS feed FROM control_signals
)
GROUP BY ALL
