SELECT species_id, phenophase_id, individual_id, year, onset_date, min(time) AS first_frost_date,
    count(*) AS n_frost_days, min(tmin) AS lowest_tmin
FROM placed_onsets JOIN weather_days USING (i, j)
WHERE tmin <= -2 AND time - onset_date BETWEEN 1 AND 30
GROUP BY ALL
