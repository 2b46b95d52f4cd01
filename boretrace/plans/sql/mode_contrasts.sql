-- Welch's t between drilling modes.
-- uses: measure_values
WITH sides AS (
    SELECT specimen, measure, drill_mode, count(*) AS n, avg(value) AS mean,
           var_samp(value) / count(*) AS u, count(DISTINCT value) > 1 AS varies
    FROM measure_values GROUP BY ALL HAVING count(*) >= 2
)
SELECT specimen, measure, a.drill_mode AS drill_mode_a, b.drill_mode AS drill_mode_b,
       a.n AS n_a, b.n AS n_b, a.mean - b.mean AS mean_diff,
       if(a.varies OR b.varies, mean_diff / sqrt(a.u + b.u), NULL) AS welch_t,
       if(a.varies OR b.varies,
          (a.u + b.u) ** 2 / (a.u ** 2 / (a.n - 1) + b.u ** 2 / (b.n - 1)), NULL) AS dof
FROM sides a JOIN sides b USING (specimen, measure)
WHERE a.drill_mode < b.drill_mode
