-- Listings with make, model, a non-NaN price and a year.
SELECT listing_id, vin, make_name, model_name, price, year FROM car_listings WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND year IS NOT NULL
