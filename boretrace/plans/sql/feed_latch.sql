-- Each regulated force reading with the packets since the reading before.
-- uses: whole_packets
WITH readings AS (
    SELECT *, lag(arrived_at) OVER (PARTITION BY launch_id ORDER BY seq) AS since
    FROM (
        SELECT DISTINCT launch_id, seq, arrived_at
        FROM force_readings JOIN logger_launches USING (launch_id)
        WHERE logger = 'regulation' AND axes[3] IS NOT NULL
    )
)
SELECT r.launch_id, r.seq, max(p.seq) AS packet_seq,
       last(p.feed_mm_s ORDER BY p.seq) AS feed_mm_s,
       epoch_us(r.arrived_at) - epoch_us(arg_max(p.arrived_at, p.seq)) AS age_us,
       greatest(count(p.seq) - 1, 0) AS overwritten
FROM readings r
LEFT JOIN whole_packets p ON p.launch_id = r.launch_id AND p.arrived_at <= r.arrived_at
    AND p.arrived_at > coalesce(r.since, '-infinity')
GROUP BY r.launch_id, r.seq, r.arrived_at
