-- The earliest, latest, lowest and highest force of each of 100 columns.
-- uses: clean_samples
WITH spans AS (
    SELECT *, min(t_s) OVER run AS lo, max(t_s) OVER run AS hi
    FROM clean_samples WHERE force_n IS NOT NULL WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, row_no,
       if(hi = lo, 0, least(99, floor((100 * (t_s - lo)) / (hi - lo))))::INT AS bucket, t_s, force_n
FROM spans
QUALIFY 1 IN (row_number() OVER (PARTITION BY run_id, bucket ORDER BY t_s, row_no),
              row_number() OVER (PARTITION BY run_id, bucket ORDER BY t_s DESC, row_no),
              row_number() OVER (PARTITION BY run_id, bucket ORDER BY force_n, row_no),
              row_number() OVER (PARTITION BY run_id, bucket ORDER BY force_n DESC, row_no))
