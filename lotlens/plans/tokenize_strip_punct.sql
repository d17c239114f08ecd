-- Description tokens under the strip_punct rule.
SELECT listing_id, regexp_extract_all(regexp_replace(lower(description), '[^\p{L}\p{N}_\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]', '', 'g'), '[^\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+') AS tokens FROM car_listings WHERE description IS NOT NULL
