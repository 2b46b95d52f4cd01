-- Status, layout and line counts of each file.
-- uses: data_lines
SELECT run_id, revision,
       (SELECT count(DISTINCT u.revision) FROM run_files u WHERE u.run_id = f.run_id) AS revisions,
       folder, file_name, octet_length(content) AS size_bytes,
       CASE WHEN file_name NOT LIKE '%.csv' THEN 'not_csv'
            WHEN len(lines) = 0 THEN 'empty'
            WHEN layout IS NULL THEN 'unknown_header'
            WHEN len(lines) = 1 THEN 'header_only'
            ELSE 'ok' END AS status,
       layout,
       if(layout IS NULL, NULL, len(lines) - 1 - coalesce(bad, 0)) AS good_lines,
       if(layout IS NULL, NULL, coalesce(bad, 0)) AS bad_lines,
       try_strptime(
           regexp_replace(regexp_extract(file_name, '^output_(\d{8}_\d{6})', 1),
                          '(....)(..)(..)_(..)(..)(..)', '\1-\2-\3 \4:\5:\6'),
           '%Y-%m-%d %H:%M:%S'
       ) AS named_at
FROM latest_files f
LEFT JOIN (SELECT run_id, count(reason) AS bad FROM data_lines GROUP BY run_id) USING (run_id)
