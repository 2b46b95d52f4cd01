-- Forces far from the median of their nine nearest readings.
-- uses: run_landmarks
WITH windows AS (
    SELECT *, max(force_n) OVER (PARTITION BY run_id) AS peak_n,
           list(force_n) OVER (
               PARTITION BY run_id ORDER BY row_no ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING
           ) AS nine
    FROM clean_samples JOIN run_landmarks USING (run_id) WHERE force_n IS NOT NULL
), medians AS (
    SELECT *, list_sort(nine)[5] AS median_n FROM windows WHERE len(nine) = 9
)
SELECT run_id, row_no, t_s, force_n, median_n,
       list_sort([abs(x - median_n) FOR x IN nine])[5] AS mad_n,
       coalesce(row_no = contact_row, false) AS is_contact, force_n = peak_n AS is_peak
FROM medians
WHERE abs(force_n - median_n) > greatest(3, 8 * mad_n)
