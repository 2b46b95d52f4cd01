-- The settings of each specimen, and how many others beat each of them.
-- uses: run_features
WITH settings AS (
    SELECT specimen, drill_mode, drill_mm, set_feed_mm_s, count(*) AS run_count,
           median(max_force_n) AS median_force_n, median(temp_rise_c) AS median_rise_c,
           median(drill_time_s) AS median_time_s
    FROM runs JOIN run_features USING (run_id)
    WHERE COLUMNS(['specimen', 'drill_mode', 'drill_mm', 'max_force_n', 'temp_rise_c']) IS NOT NULL
      AND drill_time_s > 0 AND (layout = 'L6' OR set_feed_mm_s IS NOT NULL)
    GROUP BY ALL
), compared AS (
    SELECT *,
           (SELECT count(*) FROM settings r
            WHERE r.specimen = s.specimen AND r.median_force_n <= s.median_force_n
              AND r.median_rise_c <= s.median_rise_c AND r.median_time_s <= s.median_time_s
              AND (r.median_force_n < s.median_force_n OR r.median_rise_c < s.median_rise_c
                   OR r.median_time_s < s.median_time_s)) AS beaten_by
    FROM settings s
)
SELECT *, beaten_by = 0 AS on_front FROM compared
