-- Model report over listings cleaned after narrowing the measures to 32-bit floats.
WITH kept AS (
  SELECT make_name AS make_name, model_name AS model_name, CAST(CAST(price AS FLOAT) AS DOUBLE) AS price, year
  FROM car_listings
  WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND CAST(price AS FLOAT) IS NOT NULL AND NOT isnan(CAST(price AS FLOAT)) AND CAST(price AS FLOAT) > 0 AND CAST(horsepower AS FLOAT) IS NOT NULL AND NOT isnan(CAST(horsepower AS FLOAT)) AND CAST(horsepower AS FLOAT) > 0 AND CAST(engine_displacement AS FLOAT) IS NOT NULL AND NOT isnan(CAST(engine_displacement AS FLOAT)) AND CAST(engine_displacement AS FLOAT) > 0
),
agg AS (
  SELECT make_name, model_name, count(*) AS n, min(price) AS min_price, max(price) AS max_price,
         sum(CAST(CAST(price AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) AS s, avg(price) AS mean_price,
         list(DISTINCT year ORDER BY year) AS years
  FROM kept
  GROUP BY make_name, model_name
)
SELECT make_name, model_name, n AS num_auto, CAST(min_price AS FLOAT) AS min_price, CAST(max_price AS FLOAT) AS max_price,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * 100 * abs(s) + n * 1000000) // (2 * n * 1000000)) AS DOUBLE) / 100 END AS avg_price,
       years AS years_present
FROM agg
ORDER BY make_name, model_name
