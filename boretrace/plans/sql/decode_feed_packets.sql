-- Each packet's status and value.
WITH packets AS (
    SELECT DISTINCT launch_id, seq, coalesce(octet_length(payload), 0)::INT AS byte_count,
           if(octet_length(payload) = 4, payload, NULL)::BIT::FLOAT::DOUBLE AS value
    FROM feed_packets
)
SELECT launch_id, seq, byte_count,
       CASE WHEN byte_count = 0 THEN 'empty'
            WHEN byte_count <> 4 THEN 'bad_length'
            WHEN isfinite(value) THEN 'ok'
            ELSE 'not_finite' END AS status,
       if(isfinite(value), value, NULL) AS feed_mm_s
FROM packets
