SELECT p.patient_id, b.vital_type, b.b0 + b.b1 * (p.age / 60.0) AS mean, b.std, b.unit
FROM patients p
CROSS JOIN (VALUES ('heart_rate', 70.0, 10.0, 5.0, 'bpm'), ('spo2', 97.0, -1.5, 1.0, '%'),
                   ('blood_pressure_sys', 110.0, 15.0, 8.0, 'mmHg'), ('blood_pressure_dia', 70.0, 8.0, 5.0, 'mmHg'),
                   ('temperature', 37.0, 0.0, 0.3, '°C'), ('resp_rate', 14.0, 2.0, 2.0, 'breaths/min'))
  b(vital_type, b0, b1, std, unit)
WHERE p.age IS NOT NULL AND p.age > 0 AND p.age < 120
