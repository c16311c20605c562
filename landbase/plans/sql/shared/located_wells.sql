-- The wells with a possible position.
SELECT * FROM wells WHERE isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
