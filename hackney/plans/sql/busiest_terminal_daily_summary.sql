-- Hours each terminal led (ties all lead) per New York day of the window start.
WITH own AS (SELECT *, CASE WHEN is_start THEN start_lon WHEN NOT is_start THEN end_lon END AS olon, CASE WHEN is_start THEN start_lat WHEN NOT is_start THEN end_lat END AS olat FROM ride_events),
celled AS (SELECT *, CASE WHEN olon BETWEEN -74.05 AND -73.70 AND olat BETWEEN 40.50 AND 41.00 THEN CAST(least(floor((41.0::DOUBLE - olat) / 0.00125::DOUBLE), 399) * 250 + least(floor((olon + 74.05::DOUBLE) / 0.0014::DOUBLE), 249) AS INTEGER) END AS cell_id FROM own), tz AS (SELECT c.*, t.terminal FROM celled c JOIN terminals t ON c.cell_id = t.cell_id WHERE c.event_time IS NOT NULL),
h AS (SELECT terminal, to_timestamp((epoch_us(event_time) // 3600000000 + 1) * 3600) AS window_end, count(*)::BIGINT AS ride_count FROM tz GROUP BY ALL),
l AS (SELECT *, max(ride_count) OVER (PARTITION BY window_end) AS top FROM h)
SELECT CAST(timezone('America/New_York', window_end - INTERVAL 1 HOUR) AS DATE) AS local_date, terminal,
       count(*)::BIGINT AS hours_leading, sum(ride_count)::BIGINT AS rides_in_led_hours
FROM l WHERE ride_count = top GROUP BY ALL
