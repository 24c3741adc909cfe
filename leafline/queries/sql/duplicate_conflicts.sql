SELECT species_id, phenophase_id, observation_id, count(*) AS n_copies, count(DISTINCT (tile, src_file)) AS n_files,
    count(*) FILTER (broken = []) AS n_valid,
    count(DISTINCT phenophase_status) FILTER (broken = []) > 1 AS status_conflict,
    last(broken != [] ORDER BY src_file, tile, src_pos) AND n_valid > 0 AS lost
FROM checked_records
WHERE phenophase_id IS NOT NULL AND observation_id IS NOT NULL
GROUP BY species_id, phenophase_id, observation_id
HAVING count(*) > 1
