-- Mean force and feed per half millimetre of depth, first within each run and then over the runs.
-- uses: run_landmarks
WITH fed AS (
    SELECT run_id, row_no, t_s, force_n, specimen, drill_mode,
           CASE WHEN layout = 'L6'
                THEN coalesce(last_value(feed_mm_s IGNORE NULLS) OVER so_far, 0)
                WHEN drill_mode = 'constant_feed' THEN set_feed_mm_s END AS feed
    FROM clean_samples JOIN runs USING (run_id)
    WHERE specimen IS NOT NULL AND drill_mode IS NOT NULL
    WINDOW so_far AS (PARTITION BY run_id ORDER BY row_no)
), advances AS (
    SELECT fed.*,
           feed * greatest(lead(t_s) OVER (PARTITION BY run_id ORDER BY row_no) - t_s, 0) AS mm
    FROM fed JOIN run_landmarks USING (run_id)
    WHERE row_no BETWEEN contact_row AND end_row AND force_n IS NOT NULL AND feed IS NOT NULL
), depths AS (
    SELECT *, round(sum(mm) OVER (PARTITION BY run_id ORDER BY row_no) - mm, 9) AS depth
    FROM advances
), steps AS (
    SELECT run_id, specimen, drill_mode, floor(depth * 2)::BIGINT AS step,
           avg(force_n) AS force_n, avg(feed) AS feed
    FROM depths
    GROUP BY ALL
)
SELECT specimen, drill_mode, step, step / 2 AS depth_mm, count(*) AS run_count,
       avg(force_n) AS mean_force_n, stddev_samp(force_n) AS stddev_force_n,
       avg(feed) AS mean_feed_mm_s
FROM steps
GROUP BY specimen, drill_mode, step
