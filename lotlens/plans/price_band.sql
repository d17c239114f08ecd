-- Price band of every priced listing.
SELECT listing_id, price, CASE WHEN price < 20000 THEN 'bassa' WHEN price <= 50000 THEN 'media' ELSE 'alta' END AS fascia FROM car_listings WHERE price IS NOT NULL AND NOT isnan(price)
