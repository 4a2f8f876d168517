-- Distinct (manager, phone) pairs with the id hashed from the pair.
WITH pairs AS (
    SELECT DISTINCT manager AS name, manager_phone AS phone FROM cafe_reports
    WHERE manager IS NOT NULL AND manager_phone IS NOT NULL
), h AS (SELECT *, md5(name || chr(31) || phone) AS x FROM pairs)
SELECT substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-' || substr(x, 17, 4)
       || '-' || substr(x, 21, 12) AS manager_uuid, name, phone
FROM h
