-- Hourly (by arrival) delay profile with nearest-rank percentiles.
WITH d AS (SELECT to_timestamp((epoch_us(ingest_time) // 3600000000 + 1) * 3600) AS window_end,
                  (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS delay_s FROM ride_events WHERE event_time IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY delay_s) AS rn, count(*) OVER (PARTITION BY window_end) AS n FROM d)
SELECT window_end, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE delay_s > 60)::BIGINT AS over_60s, max(delay_s) AS max_delay_s,
       max(delay_s) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50_delay_s,
       max(delay_s) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99_delay_s
FROM r GROUP BY window_end
