-- The loads behind a star that has not been refreshed.
SELECT 1 AS step
