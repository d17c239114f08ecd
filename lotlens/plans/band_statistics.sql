-- Per city, year and band: listings and half-up mean days.
WITH banded AS (
  SELECT city AS city, year, daysonmarket, description, CASE WHEN price < 20000 THEN 'bassa' WHEN price <= 50000 THEN 'media' ELSE 'alta' END AS fascia
  FROM car_listings
  WHERE city IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
),
stats AS (
  SELECT city, year, fascia, count(*) AS num_auto,
         CASE WHEN count(daysonmarket) > 0 THEN CAST(sign(sum(daysonmarket)) * ((2 * 10 * abs(sum(daysonmarket)) + count(daysonmarket) * 1) // (2 * count(daysonmarket) * 1)) AS DOUBLE) / 10 END AS avg_days
  FROM banded
  GROUP BY city, year, fascia
)
SELECT city, year, fascia, num_auto, avg_days FROM stats
