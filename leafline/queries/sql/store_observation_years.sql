SELECT tile, species_id, file_name[:4]::INT AS year,
    CASE WHEN n_before > 0 THEN 'skipped' WHEN status IN ('ok', 'empty_array') THEN 'stored' ELSE 'failed' END
        AS action,
    CASE action WHEN 'skipped' THEN n_before WHEN 'stored' THEN audit.n_records ELSE 0 END AS n_records
FROM observation_files
JOIN audit_observation_files audit USING (path)
LEFT JOIN (SELECT tile, species_id, src_file AS file_name, count(*) AS n_before FROM observation_records GROUP BY ALL)
    USING (tile, species_id, file_name)
WHERE regexp_full_match(file_name, '[0-9]{4}[.]json')
