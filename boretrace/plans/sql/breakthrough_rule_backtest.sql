-- How each stop rule fares, from the islands of low readings in every hole.
-- uses: run_landmarks
WITH readings AS (
    SELECT run_id, end_t_s - t_s AS lead_s, force_n, row_number() OVER so_far AS place,
           max(force_n) OVER so_far AS peak_n
    FROM clean_samples JOIN run_landmarks USING (run_id)
    WHERE force_n IS NOT NULL AND row_no >= contact_row AND end_row IS NOT NULL
    WINDOW so_far AS (PARTITION BY run_id ORDER BY row_no)
), lows AS (
    SELECT *, place - row_number() OVER (PARTITION BY run_id, drop_pct ORDER BY place) AS island
    FROM readings, range(10, 100, 10) drops (drop_pct)
    WHERE 100 * force_n < (100 - drop_pct) * peak_n
), firings AS (
    SELECT run_id, drop_pct, confirm_rows, arg_min(lead_s, place) AS lead_s
    FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, drop_pct, island ORDER BY place)
                      AS confirm_rows
        FROM lows
    )
    GROUP BY ALL
), trials AS (
    FROM runs JOIN run_landmarks USING (run_id), range(10, 100, 10) drops (drop_pct),
         unnest([1, 2, 4, 8, 16, 32, 64]) confirmations (confirm_rows)
    WHERE end_row IS NOT NULL
), scores AS (
    SELECT specimen, drill_mode, drop_pct::INT AS drop_pct, confirm_rows::INT AS confirm_rows,
           count(*) AS run_count, count(*) FILTER (lead_s > 1) AS early_runs,
           count(*) FILTER (abs(lead_s) <= 1) AS hit_runs,
           count(*) FILTER (lead_s IS NULL OR lead_s < -1) AS missed_runs,
           median(lead_s) FILTER (abs(lead_s) <= 1) AS median_lead_s
    FROM trials LEFT JOIN firings USING (run_id, drop_pct, confirm_rows)
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (
           PARTITION BY specimen, drill_mode ORDER BY hit_runs DESC, confirm_rows, drop_pct
       ) = 1 AS is_best
FROM scores
