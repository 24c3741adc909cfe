SELECT path, tile, resolution, date, tokens[-4] AS var, (year(date) + (month(date) >= 6)::INT)::INT AS py
FROM (
    SELECT *, string_split(file_name[:-4], '_') AS tokens, try_strptime(tokens[-1], '%Y%m%d')::DATE AS date
    FROM grid_files
    WHERE file_name LIKE '%.nc' AND file_name NOT LIKE '%/%'
)
WHERE len(tokens) >= 4 AND regexp_full_match(tokens[-1], '[0-9]{8}') AND year(date) > 0
