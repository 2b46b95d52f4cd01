-- What the loggers write, by range joins of the feeds with the sessions.
-- uses: control_sessions, tare_force, whole_packets
WITH sessions AS (
    SELECT launch_id, session_no, rig_id, logger, echo, start_at, off_at,
           coalesce(end_at, 'infinity') AS until
    FROM control_sessions JOIN logger_launches USING (launch_id)
    JOIN first_readings USING (launch_id) WHERE zero_counts IS NOT NULL
), forces AS (
    SELECT sessions.*, 1 AS kind, seq, arrived_at, arrived_at AS clock, force_n,
           lag(arrived_at) OVER (PARTITION BY launch_id, session_no ORDER BY seq) AS since
    FROM sessions JOIN tare_force USING (launch_id)
    WHERE arrived_at >= start_at AND arrived_at < until
), entries AS (
    FROM forces
    UNION ALL BY NAME
    SELECT DISTINCT sessions.*, 2 AS kind, seq, arrived_at, asked_at AS clock,
           if(isnan(ch1_c), NULL, ch1_c::DOUBLE) AS temp1_c,
           if(isnan(ch2_c), NULL, ch2_c::DOUBLE) AS temp2_c
    FROM sessions JOIN temp_readings USING (launch_id)
    WHERE asked_at >= start_at AND arrived_at < until
    UNION ALL BY NAME
    SELECT *, 3 AS kind, off_at AS arrived_at, off_at AS clock, 'False Signal Received' AS marker
    FROM sessions WHERE off_at IS NOT NULL
), switched AS (
    SELECT *, (SELECT max(effect_at) FROM control_signal_effects c
               WHERE c.launch_id = e.launch_id AND is_on AND effect_at <= e.clock) AS on_at
    FROM entries e
), timed AS (
    SELECT e.*, if(e.logger = 'constant', e.on_at, if(f.clock <= e.clock, f.clock, NULL)) AS origin
    FROM switched e
    ASOF LEFT JOIN (SELECT DISTINCT launch_id, clock FROM forces) f
        ON f.launch_id = e.launch_id AND e.on_at <= f.clock
)
SELECT *,
       row_number() OVER (PARTITION BY launch_id, session_no ORDER BY arrived_at, kind, seq)
           AS row_no,
       coalesce((epoch_us(clock) - epoch_us(origin)) / 1000000, 0) AS t_s,
       if(logger = 'regulation' AND kind = 1, (
           SELECT last(p.feed_mm_s ORDER BY p.seq) FROM whole_packets p
           WHERE p.launch_id = e.launch_id AND p.arrived_at BETWEEN e.start_at AND e.arrived_at
             AND p.arrived_at > coalesce(e.since, '-infinity')
       ), NULL) AS feed_mm_s
FROM timed e
WHERE origin IS NOT NULL OR kind = 3
