-- Messages delivered twice or never.
-- uses: feed_messages
SELECT rig_id, feed, count(DISTINCT launch_id) AS launches, sum(copies)::BIGINT AS stored_rows,
       count(*) AS messages, sum(hole)::BIGINT AS lost_messages, max(hole) AS longest_loss
FROM (
    SELECT *, seq - lag(seq, 1, 0) OVER (PARTITION BY launch_id, feed ORDER BY seq) - 1 AS hole
    FROM feed_messages
)
GROUP BY ALL
