-- let master_events = request_events
SELECT * FROM request_counts
