-- The lines whose path names a real date and hour.
SELECT * FROM feed_lines WHERE feed_date IS NOT NULL
