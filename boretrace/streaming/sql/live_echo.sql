-- The printed line of each logged force.
-- uses: logged_rows
SELECT launch_id, seq, printf('Vrijeme: %.2f s, Aksijalna sila: %.6f N', t_s, force_n) AS line
FROM logged_rows
WHERE echo AND force_n IS NOT NULL
