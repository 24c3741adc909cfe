SELECT path,
    CASE WHEN file_name NOT LIKE '%.nc' OR file_name LIKE '%/%' THEN 'overlooked'
         WHEN path NOT IN (SELECT path FROM index_weather) THEN 'bad_name'
         WHEN lat IS NULL OR lon IS NULL OR band1 IS NULL THEN 'unreadable'
         WHEN edition IS NULL THEN 'bad_shape'
         WHEN edition > 1 THEN 'superseded'
         ELSE 'ok'
    END AS status,
    n_cells, n_missing
FROM grid_files
LEFT JOIN (
    SELECT path, len(band1) AS n_cells, len(list_filter(band1, lambda v: v IS NULL OR isnan(v))) AS n_missing,
        row_number() OVER (PARTITION BY tile, resolution, date, var ORDER BY landed_at DESC, path DESC) AS edition
    FROM readable_grids
) USING (path)
