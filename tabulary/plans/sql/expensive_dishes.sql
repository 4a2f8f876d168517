-- Share of current prices above 1000.
SELECT CAST(count(*) FILTER (WHERE price > 1000) AS DOUBLE) / nullif(count(*), 0) AS share
FROM dishes_prices WHERE date_end IS NULL
