SELECT species_id, phenophase_id, count(*) AS n_onsets, regr_slope(onset_doy, warmth) AS days_per_degree,
    regr_intercept(onset_doy, warmth) AS intercept,
    IF(min(onset_doy) < max(onset_doy), corr(onset_doy, warmth), NULL) AS correlation
FROM placed_onsets
JOIN (SELECT i, j, year(time) AS year, avg(mean) AS warmth FROM weather_days WHERE month(time) <= 3 GROUP BY ALL)
    USING (i, j, year)
WHERE warmth IS NOT NULL
GROUP BY species_id, phenophase_id
HAVING count(*) >= 3 AND max(warmth) - min(warmth) > 0.01
