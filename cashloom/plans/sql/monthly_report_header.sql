WITH $entries, $june_headers
SELECT * FROM june_headers
