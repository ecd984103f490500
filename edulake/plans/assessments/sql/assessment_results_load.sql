-- builds on: downloaded_results
SELECT * EXCLUDE (downloaded_at, published_name) FROM downloaded_results WHERE published_name IS NOT NULL
