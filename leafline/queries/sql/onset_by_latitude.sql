SELECT species_id, phenophase_id, year, floor(latitude)::INT AS lat_band, count(*) AS n_plants,
    quantile_cont(onset_doy::DOUBLE, 0.1) AS doy_p10, quantile_cont(onset_doy::DOUBLE, 0.5) AS doy_median,
    quantile_cont(onset_doy::DOUBLE, 0.9) AS doy_p90
FROM plant_onsets
GROUP BY ALL
