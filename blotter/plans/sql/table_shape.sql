SELECT count(*) AS rows, CAST(11 AS INTEGER) AS columns FROM feed
