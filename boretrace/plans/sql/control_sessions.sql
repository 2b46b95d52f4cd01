-- The sessions that the signals form.
-- uses: control_signal_effects
SELECT launch_id, session_no, count(*) FILTER (is_on) AS on_count, min(effect_at) AS start_at,
       max(effect_at) FILTER (is_on) AS last_on_at,
       max(effect_at) FILTER (outcome = 'stop') AS off_at, off_at + INTERVAL 11 SECONDS AS end_at
FROM (
    SELECT *,
           count(*) FILTER (outcome = 'open') OVER (PARTITION BY launch_id ORDER BY seq)
               AS session_no
    FROM control_signal_effects
)
WHERE session_no > 0
GROUP BY launch_id, session_no
