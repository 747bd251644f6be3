SELECT p.patient_id, v.vital_type, s.slot_time
FROM patients p
CROSS JOIN (VALUES ('heart_rate'), ('spo2'), ('blood_pressure_sys'), ('blood_pressure_dia'), ('temperature'), ('resp_rate')) v(vital_type)
CROSS JOIN (SELECT unnest(generate_series(TIMESTAMPTZ '2025-06-08 00:00:00+00', TIMESTAMPTZ '2025-06-08 23:55:00+00', INTERVAL 5 MINUTE)) AS slot_time) s
