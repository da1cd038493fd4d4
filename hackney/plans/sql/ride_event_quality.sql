-- Daily data-quality report by UTC date of arrival.
WITH own AS (SELECT *, CASE WHEN is_start THEN start_lon WHEN NOT is_start THEN end_lon END AS olon, CASE WHEN is_start THEN start_lat WHEN NOT is_start THEN end_lat END AS olat FROM ride_events),
celled AS (SELECT *, CASE WHEN olon BETWEEN -74.05 AND -73.70 AND olat BETWEEN 40.50 AND 41.00 THEN CAST(least(floor((41.0::DOUBLE - olat) / 0.00125::DOUBLE), 399) * 250 + least(floor((olon + 74.05::DOUBLE) / 0.0014::DOUBLE), 249) AS INTEGER) END AS cell_id FROM own),
inst AS (SELECT ingest_time, max(event_time) AS m FROM ride_events GROUP BY ingest_time),
wm AS (SELECT ingest_time, max(m) OVER (ORDER BY ingest_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 60 SECOND AS watermark FROM inst),
x AS (SELECT o.*, wm.watermark FROM own o JOIN wm USING (ingest_time)),
g AS (SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS ingest_date, ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat,
             passenger_cnt, taxi_id, driver_id, ingest_time, count(*) AS n FROM ride_events GROUP BY ALL)
SELECT d.ingest_date, d.row_count, r.repeated_rows, d.null_time, d.null_flag, d.no_position, d.outside_box, d.out_of_bound FROM
 (SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS ingest_date, count(*)::BIGINT AS row_count,
        count(*) FILTER (WHERE event_time IS NULL)::BIGINT AS null_time,
        count(*) FILTER (WHERE is_start IS NULL)::BIGINT AS null_flag,
        count(*) FILTER (WHERE is_start IS NOT NULL AND (olon IS NULL OR olat IS NULL))::BIGINT AS no_position,
        count(*) FILTER (WHERE olon IS NOT NULL AND olat IS NOT NULL AND NOT (olon BETWEEN -74.05 AND -73.70 AND olat BETWEEN 40.50 AND 41.00))::BIGINT AS outside_box,
        count(*) FILTER (WHERE event_time <= watermark)::BIGINT AS out_of_bound
  FROM x GROUP BY 1) d
 JOIN (SELECT ingest_date, sum(n - 1)::BIGINT AS repeated_rows FROM g GROUP BY 1) r USING (ingest_date)
