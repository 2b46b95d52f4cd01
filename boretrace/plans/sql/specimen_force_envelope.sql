-- The band of per-run mean forces by quarter second after contact.
-- uses: hole_forces
SELECT specimen, drill_mode, bin, count(*) AS run_count, avg(f) AS mean_n,
       quantile_cont(f, 0.1) AS p10_n, quantile_cont(f, 0.5) AS p50_n,
       quantile_cont(f, 0.9) AS p90_n
FROM (
    SELECT run_id, floor((t_s - contact_t_s) / 0.25)::BIGINT AS bin, avg(force_n) AS f
    FROM hole_forces GROUP BY ALL
) JOIN runs USING (run_id)
WHERE specimen IS NOT NULL AND drill_mode IS NOT NULL
GROUP BY ALL
