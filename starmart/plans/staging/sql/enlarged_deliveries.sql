-- The deliveries of the feed and of the received files.
SELECT * FROM entregas UNION ALL SELECT * FROM received_deliveries
