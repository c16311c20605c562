-- Adds lon and lat to `points` (x, y, epsg) by Krüger's series for the inverse Transverse Mercator.
WITH grids (epsg, n, phi, origin_lon, scale, false_easting) AS (
    VALUES
        (3763, 1 / (2 * 298.257222101 - 1), radians(39.668258333), -8.133108333, 1, 0),
        (32629, 1 / (2 * 298.257223563 - 1), 0, -9, 0.9996, 500000)
),
on_grid AS (
    SELECT
        points AS given,
        n,
        origin_lon,
        scale * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
        (x - false_easting) / radius AS eta,
        y / radius + phi
            - (3 * n / 2 - 9 * n ^ 3 / 16) * sin(2 * phi)
            + (15 * n ^ 2 / 16 - 15 * n ^ 4 / 32) * sin(4 * phi)
            - 35 * n ^ 3 / 48 * sin(6 * phi)
            + 315 * n ^ 4 / 512 * sin(8 * phi) AS xi,
        [
            n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 - n ^ 4 / 360,
            n ^ 2 / 48 + n ^ 3 / 15 - 437 * n ^ 4 / 1440,
            17 * n ^ 3 / 480 - 37 * n ^ 4 / 840,
            4397 * n ^ 4 / 161280
        ] AS beta
    FROM points
    LEFT JOIN grids ON grids.epsg = points.epsg
),
on_sphere AS (
    SELECT
        *,
        xi - list_sum([b * sin(2 * j * xi) * cosh(2 * j * eta) FOR b, j IN beta]) AS north,
        eta - list_sum([b * cos(2 * j * xi) * sinh(2 * j * eta) FOR b, j IN beta]) AS east,
        asin(sin(north) / cosh(east)) AS chi
    FROM on_grid
)
SELECT
    given.*,
    coalesce(origin_lon + degrees(atan2(sinh(east), cos(north))), given.x) AS lon,
    coalesce(
        degrees(
            chi
            + (2 * n - 2 * n ^ 2 / 3 - 2 * n ^ 3 + 116 * n ^ 4 / 45) * sin(2 * chi)
            + (7 * n ^ 2 / 3 - 8 * n ^ 3 / 5 - 227 * n ^ 4 / 45) * sin(4 * chi)
            + (56 * n ^ 3 / 15 - 136 * n ^ 4 / 35) * sin(6 * chi)
            + 4279 * n ^ 4 / 630 * sin(8 * chi)
        ),
        given.y
    ) AS lat
FROM on_sphere
