-- When each ON and OFF takes effect, worked out one signal after the other.
WITH RECURSIVE signals AS (
    SELECT *, code = unhex('0100') AS is_on,
           row_number() OVER (PARTITION BY launch_id ORDER BY seq) AS n
    FROM (SELECT DISTINCT * FROM control_signals WHERE hex(code) IN ('0100', '0000'))
), handled AS (
    SELECT *, arrived_at AS effect_at, false AS was_on FROM signals WHERE n = 1
    UNION ALL
    SELECT s.*, greatest(s.arrived_at, h.effect_at + to_seconds(if(h.is_on, 0, 11))), h.is_on
    FROM handled h JOIN signals s ON s.launch_id = h.launch_id AND s.n = h.n + 1
)
SELECT launch_id, seq, is_on, effect_at, epoch_us(effect_at) - epoch_us(arrived_at) AS held_us,
       if(is_on, if(was_on, 'restart', 'open'), if(was_on, 'stop', 'idle_stop')) AS outcome
FROM handled
