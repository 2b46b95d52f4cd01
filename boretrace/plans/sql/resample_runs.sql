-- All channels interpolated on a quarter-second grid.
-- uses: channel_points
WITH steps AS (
    SELECT run_id,
           unnest(generate_series(ceil(min(t_s) * 4)::BIGINT, floor(max(t_s) * 4)::BIGINT)) AS step
    FROM clean_samples GROUP BY run_id
), grid AS (
    SELECT *, step / 4 AS t_s, unnest(['force_n', 'feed_mm_s', 'temp1_c', 'temp2_c']) AS channel
    FROM steps
), cells AS (
    SELECT g.*,
           if(a.t_s = g.t_s, a.value,
              a.value + (b.value - a.value) * (g.t_s - a.t_s) / (b.t_s - a.t_s)) AS value
    FROM grid g
    ASOF LEFT JOIN channel_points a
        ON g.run_id = a.run_id AND g.channel = a.channel AND g.t_s >= a.t_s
    ASOF LEFT JOIN channel_points b
        ON g.run_id = b.run_id AND g.channel = b.channel AND g.t_s < b.t_s
)
SELECT run_id, step, t_s,
       max(value) FILTER (channel = 'force_n') AS force_n,
       max(value) FILTER (channel = 'feed_mm_s') AS feed_mm_s,
       max(value) FILTER (channel = 'temp1_c') AS temp1_c,
       max(value) FILTER (channel = 'temp2_c') AS temp2_c
FROM cells
GROUP BY ALL
