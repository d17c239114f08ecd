-- Listings read, kept and dropped by the cleaning rule.
SELECT CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0 AND horsepower IS NOT NULL AND NOT isnan(horsepower) AND horsepower > 0 AND engine_displacement IS NOT NULL AND NOT isnan(engine_displacement) AND engine_displacement > 0) AS BIGINT) AS kept_rows,
       CAST(count(*) - count(*) FILTER (WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0 AND horsepower IS NOT NULL AND NOT isnan(horsepower) AND horsepower > 0 AND engine_displacement IS NOT NULL AND NOT isnan(engine_displacement) AND engine_displacement > 0) AS BIGINT) AS dropped_rows
FROM car_listings
