-- DuckDB's edit distance counts bytes, so the letters of each pair are first replaced by ones of a single byte.
WITH entries AS (
    SELECT entry_pos, species_id, [
        trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ')
        FOR name IN [coalesce(common_name, ''), concat_ws(' ', genus, species)]] AS wholes
    FROM species_catalog
), names AS (
    SELECT entry_pos, species_id, unnest(wholes || flatten([string_split(name, ' ') FOR name IN wholes])) AS name
    FROM entries
), searches AS (
    SELECT search_id, trim(regexp_replace(lower(query_text), ' +', ' ', 'g'), ' ') AS text FROM species_searches
), pairs AS (
    SELECT text, name,
        array_to_string(list_distinct(regexp_extract_all(text || name, '[^\x00-\x7F]')), '') AS wide_letters
    FROM (SELECT DISTINCT text FROM searches WHERE text != '')
    JOIN (SELECT DISTINCT name FROM names WHERE name != '') ON abs(length(text) - length(name)) <= 2
), distances AS (
    SELECT text, name, levenshtein(
        translate(text, wide_letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        translate(name, wide_letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS distance
    FROM pairs
)
SELECT search_id, entry_pos, species_id, first(name ORDER BY distance, name) AS matched_name, min(distance) AS distance,
    row_number() OVER (PARTITION BY search_id ORDER BY min(distance), entry_pos)::INT AS match_rank
FROM searches JOIN distances USING (text) JOIN names USING (name)
WHERE distance <= 2
GROUP BY search_id, entry_pos, species_id
