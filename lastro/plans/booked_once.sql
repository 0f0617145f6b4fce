-- Each transaction once.
SELECT DISTINCT * FROM booked_rows
