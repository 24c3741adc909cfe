SELECT path,
    CASE WHEN document IS NULL THEN 'malformed'
         WHEN json_type(document) != 'ARRAY' THEN 'not_array'
         WHEN json_array_length(document) = 0 THEN 'empty_array'
         WHEN list_distinct(json_type(document, '$[*]')) != ['OBJECT'] THEN 'bad_element'
         ELSE 'ok'
    END AS status,
    IF(json_type(document) = 'ARRAY', json_array_length(document)::BIGINT, NULL) AS n_records
FROM observation_documents
