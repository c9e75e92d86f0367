-- Uses: unreadable
SELECT * FROM unreadable
