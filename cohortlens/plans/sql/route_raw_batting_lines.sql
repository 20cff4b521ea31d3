-- 7-field text lines as typed batting records.
WITH {routing}
SELECT * FROM bat
