-- 22-field text lines as typed appearance records.
WITH {routing}
SELECT * FROM app
