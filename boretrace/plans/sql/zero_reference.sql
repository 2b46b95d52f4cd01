-- Each listed launch's zero.
-- uses: first_readings
SELECT launch_id, rig_id,
       CASE WHEN zero_counts IS NOT NULL THEN 'ok'
            WHEN read_at IS NOT NULL THEN 'refused'
            ELSE 'no_reading' END AS status,
       zero_counts, read_at
FROM logger_launches LEFT JOIN first_readings USING (launch_id)
