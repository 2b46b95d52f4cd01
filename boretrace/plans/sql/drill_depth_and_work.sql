-- Impulse, depth and work of each hole.
-- uses: hole_forces
WITH steps AS (
    SELECT h.run_id, h.force_n,
           greatest(lead(h.t_s) OVER (PARTITION BY h.run_id ORDER BY h.row_no) - h.t_s, 0) AS dt,
           CASE WHEN layout = 'L6' THEN coalesce(f.feed_mm_s, 0)
                WHEN drill_mode = 'constant_feed' THEN set_feed_mm_s END AS feed
    FROM hole_forces h
    ASOF LEFT JOIN (FROM clean_samples WHERE feed_mm_s IS NOT NULL) f
        ON h.run_id = f.run_id AND h.row_no >= f.row_no
    JOIN runs ON runs.run_id = h.run_id
)
SELECT run_id, sum(force_n * dt) AS impulse_ns, sum(feed * dt) AS depth_mm,
       sum(force_n * feed * dt) / 1000 AS work_j
FROM steps
GROUP BY run_id
