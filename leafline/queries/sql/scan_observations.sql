SELECT path, tile, species_id, file_name AS src_file, position - 1 AS src_pos,
    record ->> 'observation_id' AS observation_id, record ->> 'site_id' AS site_id,
    record ->> 'latitude' AS latitude, record ->> 'longitude' AS longitude,
    record ->> 'individual_id' AS individual_id, record ->> 'observation_date' AS observation_date,
    record ->> 'day_of_year' AS day_of_year, record ->> 'phenophase_status' AS phenophase_status,
    record ->> 'phenophase_id' AS phenophase_id
FROM (
    SELECT path, tile, species_id, file_name, unnest(records) AS record, generate_subscripts(records, 1) AS position
    FROM (
        SELECT *, json_extract(document, '$[*]') AS records
        FROM observation_documents JOIN audit_observation_files USING (path)
        WHERE status = 'ok'
    )
)
