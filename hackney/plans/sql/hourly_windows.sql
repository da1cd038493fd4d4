-- Each event in its UTC hour, labelled with the New York hour of the window end.
WITH w AS (SELECT ride_id, is_start, event_time, to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS window_start,
                  to_timestamp((epoch_us(event_time) // 3600000000 + 1) * 3600) AS window_end FROM ride_events WHERE event_time IS NOT NULL)
SELECT *, CAST(hour(timezone('America/New_York', window_end)) AS INTEGER) AS hour_of_day FROM w
