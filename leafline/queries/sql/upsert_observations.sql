SELECT new.*,
    CASE WHEN old.site_id IS NULL THEN 'inserted' WHEN old = new THEN 'unchanged' ELSE 'updated' END AS change
FROM files_to_clean_labels new LEFT JOIN clean_observations old USING (species_id, phenophase_id, observation_id)
UNION ALL
SELECT old.*, IF(batch.broken IS NULL, 'unchanged', 'deleted')
FROM clean_observations old LEFT JOIN latest_file_copies batch USING (species_id, phenophase_id, observation_id)
WHERE batch.broken IS DISTINCT FROM []
