WITH distances AS (
    SELECT site_id, lat, lon, 2 * 6371 * asin(sqrt(
        pow(sin(radians(lat - y) / 2), 2)
        + cos(radians(y)) * cos(radians(lat)) * pow(sin(radians(lon - x) / 2), 2))) AS distance_km
    FROM site_points JOIN (SELECT DISTINCT lat, lon FROM clean_weather) ON lat BETWEEN y - 0.1 AND y + 0.1
), tied AS (
    SELECT * FROM distances
    WHERE distance_km <= 10
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY site_id) + 1e-9
)
SELECT site_id, lat, lon, distance_km
FROM site_points LEFT JOIN tied USING (site_id)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY lat, lon) = 1
