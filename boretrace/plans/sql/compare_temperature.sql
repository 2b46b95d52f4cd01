-- The specimen temperature curves, cut only by a marker on a temperature row.
-- uses: picked_rows
SELECT comparison_id, slot, row_no, run_id, label, colour, t_s, temp1_c
FROM picked_rows WHERE temp1_c IS NOT NULL
WINDOW pick AS (PARTITION BY comparison_id, slot)
QUALIFY coalesce(t_s <= arg_min(t_s, row_no) FILTER (is_marker) OVER pick, true)
