-- Model report with keys trimmed and upper-cased, blank keys dropped.
WITH kept AS (
  SELECT make_name AS make_name, model_name AS model_name, price AS price, year
  FROM (SELECT upper(replace(regexp_replace(make_name, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 'ß', 'SS')) AS make_name, upper(replace(regexp_replace(model_name, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 'ß', 'SS')) AS model_name, price, year FROM car_listings) raw
  WHERE make_name <> '' AND model_name <> '' AND price IS NOT NULL AND NOT isnan(price) AND year IS NOT NULL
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
