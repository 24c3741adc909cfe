SELECT tile, species_id, src_file, src_pos, r.raw_id AS observation_id,
    CASE WHEN r.phenophase_id IS NULL THEN 'no_phenophase' WHEN l.broken IS NULL THEN 'superseded' ELSE 'invalid' END
        AS reason,
    coalesce(array_to_string(r.broken, ','), '') AS rules
FROM checked_records r LEFT JOIN latest_copies l USING (tile, species_id, src_file, src_pos)
WHERE l.broken IS DISTINCT FROM []
