-- The axis bounds of both kinds of diagram.
-- uses: trimmed_series
WITH extremes AS (
    SELECT run_id,
           min(value) FILTER (channel = 'force_n') AS f0,
           max(value) FILTER (channel = 'force_n') AS f1,
           min(value) FILTER (channel LIKE 'temp%') AS c0,
           max(value) FILTER (channel LIKE 'temp%') AS c1
    FROM trimmed_series GROUP BY run_id
    HAVING bool_or(channel = 'force_n') AND bool_or(channel = 'temp1_c')
)
SELECT run_id, 'regulation' AS kind,
       floor(f0 / 10)::BIGINT * 10 AS force_low, floor(f1 / 10)::BIGINT * 10 + 10 AS force_high,
       greatest(20, floor(c0 / 5)::BIGINT * 5) AS temp_low,
       floor(c1 / 5)::BIGINT * 5 + 5 AS temp_high
FROM extremes
UNION ALL
SELECT run_id, 'constant',
       floor(f0 / 10)::BIGINT * 10, floor(greatest(f1, c1) / 10)::BIGINT * 10 + 10,
       greatest(20, floor(c0 / 10)::BIGINT * 10), floor(greatest(f1, c1) / 10)::BIGINT * 10 + 10
FROM extremes
