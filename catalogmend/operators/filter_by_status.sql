-- Work-list rows at status 0.
SELECT * FROM worklist WHERE status = 0
