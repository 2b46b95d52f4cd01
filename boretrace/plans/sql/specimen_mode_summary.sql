-- Each measure by specimen and mode, with subtotals.
-- uses: measure_values
SELECT ['specimen_mode', 'specimen', 'mode', 'all'][grouping(specimen, drill_mode) + 1] AS level,
       specimen, drill_mode, measure, count(*) AS run_count, avg(value) AS mean,
       stddev_samp(value) AS stddev, median(value) AS median,
       min(value) AS lowest, max(value) AS highest
FROM measure_values
GROUP BY measure, CUBE (specimen, drill_mode)
