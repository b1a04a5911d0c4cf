SELECT lesser AS incident_a, greater AS incident_b, patient_id, days_apart::INTEGER AS days_apart
FROM pair_scores WHERE points = 3
