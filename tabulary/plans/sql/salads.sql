-- Dishes whose name starts with 'salat' (case-sensitive).
SELECT object_id, name FROM dishes WHERE starts_with(name, 'salat')
