-- The loads behind a refreshed star.
SELECT unnest([1, 2]) AS step
