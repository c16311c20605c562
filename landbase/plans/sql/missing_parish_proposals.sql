-- For each parcel without a parish, the vote of its five nearest neighbours within 500 metres.
WITH land AS (SELECT * FROM {{ registry_land }}),
journeys AS (
    SELECT
        own.parcel_id, own.lon, own.lat,
        voter.parcel_id AS voter_id, voter.parish, voter.lon AS far_lon, voter.lat AS far_lat
    FROM land AS own
    JOIN land AS voter ON voter.lat BETWEEN own.lat - 0.005 AND own.lat + 0.005
    WHERE own.parish IS NULL AND voter.parish IS NOT NULL
),
voters AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY parcel_id ORDER BY round(metres, 3), voter_id) AS turn
    FROM {{ distances }}
    WHERE round(metres, 3) <= 500
    QUALIFY turn <= 5
),
proposals AS (
    SELECT
        parcel_id,
        parish AS proposed_parish,
        sum(count(*)) OVER (PARTITION BY parcel_id) AS n_voters,
        count(*) AS n_votes
    FROM voters
    GROUP BY parcel_id, parish
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY n_votes DESC, min(turn)) = 1
)
SELECT
    parcel_id,
    holding_id,
    proposed_parish,
    coalesce(n_voters, 0)::INTEGER AS n_voters,
    coalesce(n_votes, 0)::INTEGER AS n_votes
FROM land
LEFT JOIN proposals USING (parcel_id)
WHERE parish IS NULL
