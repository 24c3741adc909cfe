SELECT *, IF(onset_doy < q1, 'early', 'late') AS side
FROM (
    SELECT species_id, phenophase_id, individual_id, year, onset_doy, count(*) OVER peers AS n_peers,
        quantile_cont(onset_doy::DOUBLE, 0.25) OVER peers AS q1, quantile_cont(onset_doy::DOUBLE, 0.75) OVER peers AS q3
    FROM plant_onsets
    WINDOW peers AS (PARTITION BY species_id, phenophase_id, floor(latitude))
)
WHERE n_peers >= 5 AND onset_doy NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
