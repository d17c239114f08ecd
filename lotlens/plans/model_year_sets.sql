-- Distinct model years per make and model.
SELECT make_name, model_name, list(DISTINCT year ORDER BY year) AS years_present, CAST(count(DISTINCT year) AS INTEGER) AS n_years
FROM car_listings
WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL
GROUP BY make_name, model_name
