-- Terminal hours with events that arrived after the hour had closed (watermark = latest earlier event time - 60 s).
WITH inst AS (SELECT ingest_time, max(event_time) AS m FROM ride_events GROUP BY ingest_time),
wm AS (SELECT ingest_time, max(m) OVER (ORDER BY ingest_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 60 SECOND AS watermark FROM inst),
own AS (SELECT *, CASE WHEN is_start THEN start_lon WHEN NOT is_start THEN end_lon END AS olon, CASE WHEN is_start THEN start_lat WHEN NOT is_start THEN end_lat END AS olat FROM ride_events WHERE event_time IS NOT NULL),
celled AS (SELECT *, CASE WHEN olon BETWEEN -74.05 AND -73.70 AND olat BETWEEN 40.50 AND 41.00 THEN CAST(least(floor((41.0::DOUBLE - olat) / 0.00125::DOUBLE), 399) * 250 + least(floor((olon + 74.05::DOUBLE) / 0.0014::DOUBLE), 249) AS INTEGER) END AS cell_id FROM own),
h AS (SELECT t.terminal, to_timestamp((epoch_us(c.event_time) // 3600000000 + 1) * 3600) AS window_end, wm.watermark FROM celled c JOIN terminals t ON c.cell_id = t.cell_id JOIN wm USING (ingest_time))
SELECT terminal, window_end, count(*) FILTER (watermark IS NULL OR window_end > watermark)::BIGINT AS published_count,
       count(*) FILTER (window_end <= watermark)::BIGINT AS late_count, count(*)::BIGINT AS corrected_count
FROM h GROUP BY terminal, window_end HAVING late_count > 0
