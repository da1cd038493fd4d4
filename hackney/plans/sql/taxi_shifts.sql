-- Events of each known taxi, cut where the next one follows after four hours or more.
WITH ev AS (SELECT taxi_id, event_time, ride_id, driver_id, lag(event_time) OVER (PARTITION BY taxi_id ORDER BY event_time) AS before
            FROM ride_events WHERE event_time IS NOT NULL AND taxi_id <> 2013000000),
numbered AS (SELECT *, sum(CASE WHEN before IS NULL OR epoch_us(event_time) - epoch_us(before) >= 14400000000 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY taxi_id ORDER BY event_time) AS shift FROM ev)
SELECT taxi_id, min(event_time) AS shift_start, max(event_time) AS shift_end, count(DISTINCT ride_id)::BIGINT AS rides,
       count(DISTINCT driver_id)::BIGINT AS drivers FROM numbered GROUP BY taxi_id, shift
