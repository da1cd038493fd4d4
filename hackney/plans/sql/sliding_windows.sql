-- Each event in the three 15-minute windows, every 5 minutes, that contain it.
SELECT ride_id, is_start, event_time, to_timestamp((epoch_us(event_time) // 300000000 + k - 3) * 300) AS window_start,
       to_timestamp((epoch_us(event_time) // 300000000 + k) * 300) AS window_end
FROM ride_events, (SELECT unnest([1, 2, 3]) AS k) ks WHERE event_time IS NOT NULL
