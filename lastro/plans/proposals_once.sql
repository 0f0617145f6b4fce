-- Each proposal once.
SELECT DISTINCT * FROM proposal_rows
