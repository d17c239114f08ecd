-- Description tokens under the ascii_words rule.
SELECT listing_id, regexp_extract_all(lower(description), '[A-Za-z0-9_]{2,}') AS tokens FROM car_listings WHERE description IS NOT NULL
