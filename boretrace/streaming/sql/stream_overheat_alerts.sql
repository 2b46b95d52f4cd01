-- An alert is the first hot reading between two cool ones, and all that follow it there.
WITH readings AS (
    SELECT *,
           arg_min(arrived_at, seq) FILTER (ch1_c < 45) OVER later AS cleared_at,
           min(seq) FILTER (ch1_c < 45) OVER later AS cleared_seq
    FROM (SELECT DISTINCT * FROM temp_readings WHERE NOT isnan(ch1_c))
    WINDOW later AS (PARTITION BY launch_id ORDER BY seq DESC)
), spells AS (
    SELECT *, min(seq) FILTER (ch1_c >= 47) OVER (PARTITION BY launch_id, cleared_seq) AS raised_seq
    FROM readings WHERE ch1_c >= 45
)
SELECT launch_id, raised_seq, arg_min(rig_id, seq) AS rig_id, arg_min(arrived_at, seq) AS raised_at,
       cleared_at, count(*) AS readings, max(ch1_c)::DOUBLE AS peak_c
FROM spells
WHERE seq >= raised_seq
GROUP BY ALL
