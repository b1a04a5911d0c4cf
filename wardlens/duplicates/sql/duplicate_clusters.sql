WITH RECURSIVE matches AS MATERIALIZED (
    SELECT unnest([lesser, greater]) AS here, unnest([greater, lesser]) AS there FROM pair_scores WHERE points > 1
),
-- Only an incident that matches no smaller one can be the smallest of its cluster.
reached (incident_id, origin) AS (
    SELECT incident_id, incident_id FROM f_incident ANTI JOIN matches ON here = incident_id AND there < here
    UNION
    SELECT there, origin FROM reached JOIN matches ON here = incident_id AND there > origin
)
SELECT incident_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY incident_id
