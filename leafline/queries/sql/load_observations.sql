SELECT raw.* EXCLUDE (path, phenophase_id)
FROM scan_observations raw JOIN checked_file_records checked USING (path, src_pos)
WHERE checked.phenophase_id = 371
