-- Adds the great-circle `metres` between lon, lat and far_lon, far_lat to `journeys`.
SELECT
    *,
    2 * 6371008.8 * asin(least(1, sqrt(
        sin(radians(far_lat - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(far_lat)) * sin(radians(far_lon - lon) / 2) ^ 2
    ))) AS metres
FROM journeys
