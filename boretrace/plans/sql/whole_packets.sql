-- The packets of four bytes, with their arrival.
-- uses: decode_feed_packets
SELECT DISTINCT launch_id, seq, arrived_at, feed_mm_s
FROM feed_packets JOIN decode_feed_packets USING (launch_id, seq)
WHERE byte_count = 4
