SELECT patient_id, name, age, gender, ward, admitted_at FROM patients WHERE patient_id = 'P007'
