-- Pickups at each terminal by destination cell.
WITH p AS (SELECT
  CASE WHEN start_lon BETWEEN -74.05 AND -73.70 AND start_lat BETWEEN 40.50 AND 41.00 THEN CAST(least(floor((41.0::DOUBLE - start_lat) / 0.00125::DOUBLE), 399) * 250 + least(floor((start_lon + 74.05::DOUBLE) / 0.0014::DOUBLE), 249) AS INTEGER) END AS cell_id,
  CASE WHEN end_lon BETWEEN -74.05 AND -73.70 AND end_lat BETWEEN 40.50 AND 41.00 THEN CAST(least(floor((41.0::DOUBLE - end_lat) / 0.00125::DOUBLE), 399) * 250 + least(floor((end_lon + 74.05::DOUBLE) / 0.0014::DOUBLE), 249) AS INTEGER) END AS dest_cell_id
  FROM ride_events WHERE is_start)
SELECT t.terminal, p.dest_cell_id, count(*)::BIGINT AS ride_count FROM p JOIN terminals t ON p.cell_id = t.cell_id GROUP BY ALL
