-- The line of each measure on the programmed feed.
-- uses: measure_values
SELECT specimen, drill_mm, measure, count(*) AS run_count,
       regr_slope(value, set_feed_mm_s) AS slope, regr_intercept(value, set_feed_mm_s) AS intercept,
       if(count(DISTINCT value) > 1, corr(value, set_feed_mm_s), NULL) AS correlation
FROM measure_values
WHERE drill_mode = 'constant_feed'
  AND specimen IS NOT NULL AND drill_mm IS NOT NULL AND set_feed_mm_s IS NOT NULL
GROUP BY specimen, drill_mm, measure
HAVING count(DISTINCT set_feed_mm_s) > 1
