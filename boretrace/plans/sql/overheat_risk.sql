-- The share of holes that reached 47 °C per setting, with Wilson's 95% interval.
-- uses: run_features
WITH counts AS (
    SELECT specimen, drill_mode, drill_mm, set_feed_mm_s, 1.959964::DOUBLE AS z,
           count(*) AS n, count(*) FILTER (max_temp_c >= 47) AS k
    FROM runs JOIN run_features USING (run_id) WHERE max_temp_c IS NOT NULL GROUP BY ALL
)
SELECT specimen, drill_mode, drill_mm, set_feed_mm_s, n AS run_count, k AS overheated,
       k / n AS risk,
       (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS risk_low,
       (k + z * z / 2 + z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS risk_high
FROM counts
