-- All ordered pairs of different sites at most 25 km apart.
SELECT * FROM (
    SELECT a.site_id, b.site_id AS neighbour_id, 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.y - a.y) / 2), 2)
        + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2))) AS distance_km
    FROM site_points a JOIN site_points b ON b.y BETWEEN a.y - 0.25 AND a.y + 0.25
)
WHERE site_id != neighbour_id AND distance_km <= 25
