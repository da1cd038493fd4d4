-- One row per event: first arrival and number of copies.
SELECT ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id,
       min(ingest_time) AS ingest_time, count(*)::BIGINT AS copies
FROM ride_events GROUP BY ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id
