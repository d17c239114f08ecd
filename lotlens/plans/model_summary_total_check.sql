-- Summed model-report counts against valid and input rows.
SELECT CAST(count(*) FILTER (WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND year IS NOT NULL) AS BIGINT) AS total_vehicles,
       CAST(count(*) FILTER (WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND year IS NOT NULL) AS BIGINT) AS valid_rows,
       CAST(count(*) AS BIGINT) AS input_rows
FROM car_listings
