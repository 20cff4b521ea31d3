-- Text lines that are neither kind of record, with the first reason that applies.
WITH {routing}
SELECT file_name, line_no, kind AS reason FROM classified WHERE kind NOT IN ('batting', 'appearance')
