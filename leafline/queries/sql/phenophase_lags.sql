SELECT species_id, a.phenophase_id AS phenophase_a, b.phenophase_id AS phenophase_b, count(*) AS n_pairs,
    avg(b.onset_doy - a.onset_doy) AS mean_lag, median((b.onset_doy - a.onset_doy)::DOUBLE) AS median_lag,
    count(*) FILTER (b.onset_doy < a.onset_doy) AS n_reversed
FROM plant_onsets a JOIN plant_onsets b USING (species_id, individual_id, year)
WHERE a.phenophase_id < b.phenophase_id
GROUP BY ALL
