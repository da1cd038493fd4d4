-- One trip per ride: its first start and end events, with the smallest cell among events of that time.
WITH ev AS (SELECT *, CASE WHEN is_start THEN start_lon ELSE end_lon END AS olon, CASE WHEN is_start THEN start_lat ELSE end_lat END AS olat
            FROM ride_events WHERE event_time IS NOT NULL AND is_start IS NOT NULL),
celled AS (SELECT ride_id, is_start, event_time, CASE WHEN olon BETWEEN -74.05 AND -73.70 AND olat BETWEEN 40.50 AND 41.00 THEN CAST(least(floor((41.0::DOUBLE - olat) / 0.00125::DOUBLE), 399) * 250 + least(floor((olon + 74.05::DOUBLE) / 0.0014::DOUBLE), 249) AS INTEGER) END AS cell_id FROM ev),
times AS (SELECT ride_id, min(event_time) FILTER (is_start) AS start_time, min(event_time) FILTER (NOT is_start) AS end_time FROM celled GROUP BY ride_id)
SELECT t.ride_id, t.start_time, t.end_time, (epoch_us(t.end_time) - epoch_us(t.start_time)) / 1e6 AS duration_s,
       (SELECT min(cell_id) FROM celled c WHERE c.ride_id = t.ride_id AND c.is_start AND c.event_time = t.start_time) AS pickup_cell_id,
       (SELECT min(cell_id) FROM celled c WHERE c.ride_id = t.ride_id AND NOT c.is_start AND c.event_time = t.end_time) AS dropoff_cell_id
FROM times t
