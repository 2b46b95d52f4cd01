-- Each launch's force reading with the lowest number.
SELECT launch_id, axes[3] AS zero_counts, arrived_at AS read_at
FROM force_readings
QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY seq) = 1
