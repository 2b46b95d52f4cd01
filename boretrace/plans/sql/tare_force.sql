-- Raw counts as newtons.
-- uses: first_readings
SELECT DISTINCT launch_id, seq, rig_id, arrived_at, (zero_counts - axes[3]) / 1000000 AS force_n
FROM force_readings JOIN first_readings USING (launch_id)
WHERE force_n IS NOT NULL
