-- Ride events with both ends inside the city box.
SELECT * FROM ride_events WHERE start_lon BETWEEN -74.05 AND -73.70 AND start_lat BETWEEN 40.50 AND 41.00 AND end_lon BETWEEN -74.05 AND -73.70 AND end_lat BETWEEN 40.50 AND 41.00
