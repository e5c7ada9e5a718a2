"""DuckDB reference queries that verify the clustered range scans using plain filters."""

BUILD_INDEX_AND_SCAN = """
SELECT bounds, count(rating) AS row_count, min(rating) AS min_key, max(rating) AS max_key,
       min(user_id) AS first_user
FROM (VALUES
    ('(25,40)', 26, 39), ('[20,35]', 20, 35), ('(-3,3)', -2, 2), ('(996,1001)', 997, 1000),
    ('(0,1)', 1, 0), ('(300,400)', 301, 399), ('[3000,4000)', 3000, 3999)
) AS scans(bounds, lowest, highest)
LEFT JOIN auction_users ON rating BETWEEN lowest AND highest
GROUP BY bounds
"""

APPEND_CLUSTERED = """
FROM (
    SELECT 'stored' AS origin, item_id, user_id, amount, bid_time FROM auction_bids
    UNION ALL SELECT 'appended', item_id, user_id, amount, bid_time FROM bid_attempts
)
WHERE amount > 25 AND amount < 40
ORDER BY amount
"""

RANGE_SCAN_TEXT_KEY = """
SELECT user_id, item_id, amount, bid_time FROM auction_bids
WHERE user_id > 'a' AND user_id <= 'd'
ORDER BY user_id
"""

RANGE_SCAN_DOUBLE_KEY = """
SELECT rank() OVER (ORDER BY temperature) AS key_rank, temperature, * EXCLUDE (temperature)
FROM store_weeks
WHERE temperature BETWEEN 20 AND 35
ORDER BY temperature
"""

RANGE_FETCH = "SELECT * FROM auctions WHERE currently > 25 AND currently < 40"
