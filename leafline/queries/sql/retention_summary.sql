SELECT species_id, phenophase_id, n_records, count(*) AS n_unique, count(*) FILTER (broken = []) AS n_kept
FROM latest_copies
JOIN (SELECT species_id, phenophase_id, count(*) AS n_records FROM checked_records GROUP BY ALL)
    USING (species_id, phenophase_id)
GROUP BY ALL
