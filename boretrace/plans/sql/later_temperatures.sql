-- Each specimen temperature with the first later one that is at least three seconds ahead.
-- uses: clean_samples
WITH readings AS (SELECT * FROM clean_samples WHERE temp1_c IS NOT NULL)
SELECT now.run_id, now.row_no, if(now.run_id % 5 = 0, 'test', 'train') AS split, now.temp1_c,
       arg_min(later.temp1_c, later.row_no) AS actual_c
FROM readings now LEFT JOIN readings later
  ON later.run_id = now.run_id AND later.row_no > now.row_no AND later.t_s >= now.t_s + 3
GROUP BY ALL
