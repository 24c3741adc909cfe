SELECT path, status = 'ok' AS accepted, count(src_pos) AS n_records, count(*) FILTER (broken = []) AS n_valid
FROM audit_observation_files LEFT JOIN checked_file_records USING (path)
GROUP BY ALL
