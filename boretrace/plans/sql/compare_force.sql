-- The force curves, cut only by a marker on a force row.
-- uses: picked_rows
SELECT comparison_id, slot, row_no, run_id, label, colour, t_s, force_n
FROM picked_rows WHERE force_n IS NOT NULL
WINDOW pick AS (PARTITION BY comparison_id, slot)
QUALIFY coalesce(t_s <= arg_min(t_s, row_no) FILTER (is_marker) OVER pick, true)
