-- Every year of every distinct observation request, and whether it is stored.
SELECT *, (tile, species_id, year || '.json') IN (
        SELECT (tile, species_id, src_file) FROM observation_records
        UNION SELECT (tile, species_id, file_name) FROM observation_files) AS stored
FROM (SELECT DISTINCT *, unnest(generate_series(start_year, end_year))::INT AS year FROM observation_requests)
