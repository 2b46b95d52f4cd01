-- Runs, holes and drilling time for every rig and month.
-- uses: run_features
WITH calendar AS (
    SELECT rig_id,
           unnest((
               SELECT generate_series(date_trunc('month', min(started_at)), max(started_at),
                                      INTERVAL 1 MONTH)
               FROM runs
           ))::DATE AS month_start
    FROM (SELECT rig_id FROM rigs UNION SELECT rig_id FROM runs)
), drilled AS (
    SELECT run_id, rig_id, date_trunc('month', started_at)::DATE AS month_start, drill_time_s
    FROM runs LEFT JOIN run_features USING (run_id)
)
SELECT rig_id, month_start, site, count(run_id) AS run_count, count(drill_time_s) AS holes,
       coalesce(sum(drill_time_s), 0) AS drill_s,
       (sum(holes) OVER (PARTITION BY rig_id ORDER BY month_start))::BIGINT AS holes_to_date
FROM calendar LEFT JOIN rigs USING (rig_id) LEFT JOIN drilled USING (rig_id, month_start)
GROUP BY rig_id, month_start, site
