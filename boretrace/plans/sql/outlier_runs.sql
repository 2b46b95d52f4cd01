-- Measures with a modified z-score beyond 3.5 among their peers.
-- uses: measure_values
WITH centred AS (
    SELECT *, median(value) OVER peers AS median
    FROM measure_values
    WHERE specimen IS NOT NULL AND drill_mode IS NOT NULL AND drill_mm IS NOT NULL
    WINDOW peers AS (PARTITION BY specimen, drill_mode, drill_mm, measure)
    QUALIFY count(*) OVER peers >= 5
), scaled AS (
    SELECT *,
           median(abs(value - median))
               OVER (PARTITION BY specimen, drill_mode, drill_mm, measure) AS mad
    FROM centred
)
SELECT run_id, measure, value, median, mad, 0.6745 * (value - median) / mad AS score
FROM scaled
WHERE mad > 0 AND abs(score) > 3.5
