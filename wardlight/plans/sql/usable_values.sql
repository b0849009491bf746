-- One row for each usable reading and vital that has a value.
SELECT * FROM usable_readings
UNPIVOT (value FOR vital IN (heart_rate, bp_systolic, bp_diastolic, glucose, spo2))
