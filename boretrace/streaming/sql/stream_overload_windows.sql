-- Sliding seconds with at least five forces over the rig's limit.
-- uses: tare_force
WITH placed AS (
    SELECT *,
           time_bucket(INTERVAL 500 MILLISECONDS, arrived_at) - to_milliseconds(unnest([0, 500]))
               AS window_start
    FROM tare_force JOIN rigs USING (rig_id)
)
SELECT rig_id, window_start, count(*) FILTER (force_n > force_limit_n) AS over_count,
       count(*) AS force_count, max(force_n) AS max_force_n
FROM placed
GROUP BY ALL
HAVING over_count >= 5
