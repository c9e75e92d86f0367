-- Uses: managed
SELECT * FROM managed
