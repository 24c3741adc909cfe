WITH documents AS (
    SELECT *, IF(json_valid(try(decode(content))), try(decode(content)), NULL) AS document FROM catalog_downloads
), newest AS (
    SELECT catalog_name, document
    FROM documents
    WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
    QUALIFY row_number() OVER (PARTITION BY catalog_name ORDER BY fetched_at DESC, download_id DESC) = 1
), entries AS (
    SELECT catalog_name, unnest(json_extract(document, '$[*]')) AS entry FROM newest
)
SELECT catalog_name, (entry ->> 'species_id')::BIGINT AS entry_id, entry ->> 'common_name' AS entry_name,
    entry ->> 'genus' AS genus, entry ->> 'species' AS species
FROM entries WHERE catalog_name = 'species'
UNION ALL
SELECT catalog_name, (entry ->> 'phenophase_id')::BIGINT, entry ->> 'phenophase_name', NULL, NULL
FROM entries WHERE catalog_name = 'phenophases'
UNION ALL
SELECT 'species', species_id, common_name, genus, species
FROM species_catalog WHERE 'species' NOT IN (SELECT catalog_name FROM newest)
UNION ALL
SELECT 'phenophases', phenophase_id, phenophase_name, NULL, NULL
FROM phenophase_catalog WHERE 'phenophases' NOT IN (SELECT catalog_name FROM newest)
