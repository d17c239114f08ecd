-- Model report over the cleaned listings.
WITH kept AS (
  SELECT make_name AS make_name, model_name AS model_name, price AS price, year
  FROM car_listings
  WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0 AND horsepower IS NOT NULL AND NOT isnan(horsepower) AND horsepower > 0 AND engine_displacement IS NOT NULL AND NOT isnan(engine_displacement) AND engine_displacement > 0
),
agg AS (
  SELECT make_name, model_name, count(*) AS n, min(price) AS min_price, max(price) AS max_price,
         sum(CAST(CAST(price AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) AS s, avg(price) AS mean_price,
         list(DISTINCT year ORDER BY year) AS years
  FROM kept
  GROUP BY make_name, model_name
)
SELECT make_name, model_name, n AS num_auto, min_price AS min_price, max_price AS max_price,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * 100 * abs(s) + n * 1000000) // (2 * n * 1000000)) AS DOUBLE) / 100 END AS avg_price,
       years AS years_present
FROM agg
ORDER BY make_name, model_name
