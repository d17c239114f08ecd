-- One row per word occurrence with its 1-based position.
WITH kept AS (
  SELECT listing_id, city, year, CASE WHEN price < 20000 THEN 'bassa' WHEN price <= 50000 THEN 'media' ELSE 'alta' END AS fascia, regexp_extract_all(lower(description), '[\p{L}\p{N}_]+') AS toks
  FROM car_listings
  WHERE city IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
)
SELECT listing_id, city, year, fascia, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS term
FROM kept
