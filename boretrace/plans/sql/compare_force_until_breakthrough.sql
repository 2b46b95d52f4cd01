-- The force curves, cut by the first marker on any row.
-- uses: picked_rows
SELECT comparison_id, slot, row_no, run_id, label, colour, t_s, force_n
FROM picked_rows
WINDOW pick AS (PARTITION BY comparison_id, slot)
QUALIFY force_n IS NOT NULL
    AND coalesce(t_s <= arg_min(t_s, row_no) FILTER (is_marker) OVER pick, true)
