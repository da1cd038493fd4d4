-- Runs of consecutive popular windows of one cell and direction.
WITH own AS (SELECT *, CASE WHEN is_start THEN start_lon WHEN NOT is_start THEN end_lon END AS olon, CASE WHEN is_start THEN start_lat WHEN NOT is_start THEN end_lat END AS olat FROM ride_events),
celled AS (SELECT *, CASE WHEN olon BETWEEN -74.05 AND -73.70 AND olat BETWEEN 40.50 AND 41.00 THEN CAST(least(floor((41.0::DOUBLE - olat) / 0.00125::DOUBLE), 399) * 250 + least(floor((olon + 74.05::DOUBLE) / 0.0014::DOUBLE), 249) AS INTEGER) END AS cell_id FROM own), sliding AS (SELECT c.*, to_timestamp((epoch_us(event_time) // 300000000 + k) * 300) AS window_end FROM celled c, (SELECT unnest([1, 2, 3]) AS k) ks WHERE start_lon BETWEEN -74.05 AND -73.70 AND start_lat BETWEEN 40.50 AND 41.00 AND end_lon BETWEEN -74.05 AND -73.70 AND end_lat BETWEEN 40.50 AND 41.00 AND event_time IS NOT NULL AND is_start IS NOT NULL),
counts AS (SELECT cell_id, is_start, window_end, count(*)::BIGINT AS ride_count FROM sliding GROUP BY ALL),
p AS (SELECT * FROM counts WHERE ride_count >= 20),
g AS (SELECT *, epoch_us(window_end) // 300000000 - row_number() OVER (PARTITION BY cell_id, is_start ORDER BY window_end) AS grp FROM p)
SELECT cell_id, is_start, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*)::BIGINT AS windows, max(ride_count)::BIGINT AS peak_count
FROM g GROUP BY cell_id, is_start, grp
