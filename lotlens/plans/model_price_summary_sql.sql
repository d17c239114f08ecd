-- Model report with an unrounded mean and semicolon-joined years.
WITH kept AS (
  SELECT make_name AS make_name, model_name AS model_name, price AS price, year
  FROM car_listings
  WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND year IS NOT NULL
),
agg AS (
  SELECT make_name, model_name, count(*) AS n, min(price) AS min_price, max(price) AS max_price,
         sum(CAST(CAST(price AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) AS s, avg(price) AS mean_price,
         list(DISTINCT year ORDER BY year) AS years
  FROM kept
  GROUP BY make_name, model_name
)
SELECT make_name, model_name, n AS count, min_price AS min_price, max_price AS max_price,
       mean_price AS avg_price,
       array_to_string(years, ';') AS years_list
FROM agg
ORDER BY make_name, model_name
