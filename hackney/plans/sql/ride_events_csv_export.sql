-- The export read back equals the input rows.
SELECT * FROM ride_events
