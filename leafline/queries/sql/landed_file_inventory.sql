SELECT tile, kind, count(*) FILTER (listed) AS n_listed, count(*) FILTER (NOT listed) AS n_overlooked,
    count(DISTINCT folder) FILTER (listed) AS n_folders, count(*) FILTER (listed AND size = 0) AS n_empty,
    max(landed_at) FILTER (listed) AS last_landed_at
FROM (
    SELECT *, ends_with(file_name, suffix) AND file_name NOT LIKE '%/%' AS listed
    FROM (
        SELECT tile, file_name, landed_at, 'observations' AS kind, '.json' AS suffix, species_id::VARCHAR AS folder,
            octet_length(content) AS size
        FROM observation_files
        UNION ALL
        SELECT tile, file_name, landed_at, 'archives', '.zip', resolution, octet_length(content) FROM weather_archives
        UNION ALL
        SELECT tile, file_name, landed_at, 'grids', '.nc', resolution, coalesce(len(band1), 0) FROM grid_files
    )
)
GROUP BY ALL
