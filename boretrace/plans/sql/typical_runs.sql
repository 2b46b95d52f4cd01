-- Per specimen and mode, the complete run whose worst modified z-score is least.
-- uses: measure_values
WITH complete AS (
    SELECT * FROM measure_values WHERE specimen IS NOT NULL AND drill_mode IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY run_id) = 4
), scored AS (
    SELECT *, 0.6745 * (value - median(value) OVER peers) / nullif(mad(value) OVER peers, 0) AS z
    FROM complete WINDOW peers AS (PARTITION BY specimen, drill_mode, measure)
), worst AS (
    SELECT specimen, drill_mode, run_id, round(coalesce(max(abs(z)), 0), 9) AS worst_score
    FROM scored GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY specimen, drill_mode) AS candidates
FROM worst
QUALIFY row_number() OVER (PARTITION BY specimen, drill_mode ORDER BY worst_score, run_id) = 1
