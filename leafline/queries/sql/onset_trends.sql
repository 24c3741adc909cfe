SELECT species_id, phenophase_id, count(DISTINCT individual_id) AS n_plants, count(*) AS n_onsets,
    sum(x * y) / sum(x * x) AS days_per_year
FROM (
    SELECT *, year - avg(year) OVER plant AS x, onset_doy - avg(onset_doy) OVER plant AS y
    FROM plant_onsets
    WINDOW plant AS (PARTITION BY species_id, phenophase_id, individual_id)
    QUALIFY count(*) OVER plant > 1
)
GROUP BY ALL
