-- The last copy of each observation in the landed files, sound or not.
SELECT * FROM checked_file_records
WHERE phenophase_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY species_id, phenophase_id, identity ORDER BY src_file DESC, tile DESC, src_pos DESC) = 1
