-- Each launch with messages: whether it is retired, and what is stored of it.
-- uses: feed_messages, control_sessions
WITH launches AS (
    SELECT launch_id, max(arrived_at) AS last_at, count(*) AS messages,
           count(*) FILTER (seq_before IS DISTINCT FROM seq - 1) AS seq_ranges
    FROM (SELECT *, lag(seq) OVER (PARTITION BY launch_id, feed ORDER BY seq) AS seq_before
          FROM feed_messages)
    GROUP BY launch_id
), sessions AS (
    SELECT launch_id, count(*) AS sessions, bool_or(off_at IS NULL) AS is_open
    FROM control_sessions GROUP BY launch_id
), judged AS (
    SELECT *, last_at + INTERVAL 7 DAYS < max(last_at) OVER () AS is_retired FROM launches
)
SELECT launch_id, if(is_retired, 'retired', 'live') AS state, last_at,
       if(is_retired, 0, messages) AS live_messages,
       if(is_retired, messages, 0) AS history_messages, seq_ranges,
       coalesce(sessions, 0) AS session_count, coalesce(is_open, false) AS left_open
FROM judged LEFT JOIN sessions USING (launch_id)
