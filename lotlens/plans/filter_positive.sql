-- Listings with positive price, horsepower and displacement.
SELECT listing_id, price, horsepower, engine_displacement FROM car_listings WHERE price > 0 AND NOT isnan(price) AND horsepower > 0 AND NOT isnan(horsepower) AND engine_displacement > 0 AND NOT isnan(engine_displacement)
