-- The listed observation files with their text, where it is valid JSON.
SELECT * EXCLUDE (content, text), IF(json_valid(text), text, NULL) AS document
FROM (SELECT *, try(decode(content)) AS text FROM observation_files)
WHERE file_name LIKE '%.json' AND file_name NOT LIKE '%/%'
