-- Work-list rows at a status other than 3 and 4.
SELECT * FROM worklist WHERE status NOT IN (3, 4)
