-- The last stored copy of each observation, sound or not.
SELECT * FROM checked_records
WHERE phenophase_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY species_id, phenophase_id, identity ORDER BY src_file DESC, tile DESC, src_pos DESC) = 1
