-- Stretches of force readings without a gap above 100 ms.
WITH gaps AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER launch) AS gap_us
    FROM (SELECT DISTINCT * FROM force_readings WHERE axes[3] IS NOT NULL)
    WINDOW launch AS (PARTITION BY launch_id ORDER BY arrived_at)
)
SELECT launch_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS readings
FROM (
    SELECT *,
           count(*) FILTER (gap_us > 100000) OVER (PARTITION BY launch_id ORDER BY arrived_at)
               AS outages
    FROM gaps
)
GROUP BY launch_id, outages
