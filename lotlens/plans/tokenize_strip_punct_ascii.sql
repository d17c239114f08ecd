-- Description tokens under the strip_punct_ascii rule.
SELECT listing_id, regexp_extract_all(lower(regexp_replace(description, '[^A-Za-z0-9_ \t-\r]', '', 'g')), '[^ \t-\r]+') AS tokens FROM car_listings WHERE description IS NOT NULL
