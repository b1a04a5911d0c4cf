SELECT patient_id, mrn_norm, mrn_v2,
       CASE WHEN mrn_norm IS NULL THEN 'missing'
            WHEN contains(mrn_norm, 'O') THEN if(mrn_v2 IS NULL, 'discarded', 'repaired')
            WHEN mrn_norm = repeat('0', 6 - length(patient_id::VARCHAR)) || patient_id THEN 'correct'
            ELSE 'irregular' END AS outcome
FROM patients
