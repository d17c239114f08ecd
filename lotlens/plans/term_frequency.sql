-- Word occurrences per city, year and band.
WITH banded AS (
  SELECT city AS city, year, daysonmarket, description, CASE WHEN price < 20000 THEN 'bassa' WHEN price <= 50000 THEN 'media' ELSE 'alta' END AS fascia
  FROM car_listings
  WHERE city IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
),
words AS (
  SELECT city, year, fascia, unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}_]+')) AS term FROM banded
),
freq AS (
  SELECT city, year, fascia, term, count(*) AS freq FROM words GROUP BY city, year, fascia, term
),
ranked AS (
  SELECT city, year, fascia, term, freq,
         row_number() OVER (PARTITION BY city, year, fascia ORDER BY freq DESC, term) AS rnk
  FROM freq
),
top AS (
  SELECT city, year, fascia, string_agg(term, ' ' ORDER BY rnk) AS top3
  FROM ranked WHERE rnk <= 3
  GROUP BY city, year, fascia
)
SELECT city, year, fascia, term, freq FROM freq
