-- Each customer's entry after all events.
SELECT * FROM master_states QUALIFY turn = max(turn) OVER (PARTITION BY id)
