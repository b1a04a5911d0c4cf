WITH RECURSIVE people AS (
    SELECT person_id, nullif(dob, '') AS born,
           nullif(trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' '), '') AS name,
           right(regexp_replace(phone, '\D', '', 'g'), 9) AS number
    FROM core_person
),
links AS MATERIALIZED (
    SELECT x.person_id AS here, y.person_id AS there
    FROM people x JOIN people y USING (born)
    WHERE x.name = y.name OR (x.number = y.number AND length(x.number) = 9)
),
reached (person_id, origin) AS (
    SELECT person_id, person_id FROM people
    UNION
    SELECT there, origin FROM reached JOIN links ON here = person_id AND there > origin
),
mastered AS (
    SELECT person_id, min(origin) AS master_person_id,
           (SELECT count(*) FROM core_patient p WHERE p.person_id = r.person_id) AS records
    FROM reached r GROUP BY person_id
)
SELECT person_id, master_person_id, count(*) OVER same_master AS person_count,
       (sum(records) OVER same_master)::BIGINT AS patient_count
FROM mastered WINDOW same_master AS (PARTITION BY master_person_id)
