-- Description tokens under the words rule.
SELECT listing_id, regexp_extract_all(lower(description), '[\p{L}\p{N}_]+') AS tokens FROM car_listings WHERE description IS NOT NULL
