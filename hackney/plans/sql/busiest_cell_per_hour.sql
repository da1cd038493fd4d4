-- The cell with the most events in each hour; ties go to the greatest cell id.
WITH own AS (SELECT *, CASE WHEN is_start THEN start_lon WHEN NOT is_start THEN end_lon END AS olon, CASE WHEN is_start THEN start_lat WHEN NOT is_start THEN end_lat END AS olat FROM ride_events),
celled AS (SELECT *, CASE WHEN olon BETWEEN -74.05 AND -73.70 AND olat BETWEEN 40.50 AND 41.00 THEN CAST(least(floor((41.0::DOUBLE - olat) / 0.00125::DOUBLE), 399) * 250 + least(floor((olon + 74.05::DOUBLE) / 0.0014::DOUBLE), 249) AS INTEGER) END AS cell_id FROM own),
h AS (SELECT cell_id, to_timestamp((epoch_us(event_time) // 3600000000 + 1) * 3600) AS window_end, count(*)::BIGINT AS ride_count FROM celled
      WHERE cell_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY ride_count DESC, cell_id DESC) AS rn FROM h)
SELECT window_end, CAST(hour(timezone('America/New_York', window_end)) AS INTEGER) AS hour_of_day, cell_id, ride_count FROM r WHERE rn = 1
