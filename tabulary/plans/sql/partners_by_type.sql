-- Cafes in the cities that bear the first city's name.
SELECT p.id AS partner_id, p.chain, trim(p.type) AS type, p.city_id, c.city_name
FROM partners p JOIN cities c USING (city_id)
WHERE lower(trim(p.type)) = 'кафе' AND c.city_name = (SELECT arg_min(city_name, city_id) FROM cities)
