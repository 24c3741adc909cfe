SELECT search_id, entry_pos, species_id, common_name, concat_ws(' ', genus, species) AS scientific_name,
    concat(common_name, ' (', scientific_name, ')') AS label
FROM species_searches
JOIN species_catalog ON contains(lower(concat_ws(' ', common_name, genus, species)), lower(query_text))
