SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY distance_km, neighbour_id)::INT AS neighbour_rank,
    neighbour_id, distance_km
FROM site_distances
QUALIFY neighbour_rank <= 3
