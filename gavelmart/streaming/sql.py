"""DuckDB batch queries that compute the expected final state of each streaming table."""

from gavelmart.plans.bidding.sql import ATTEMPTS_WITH_CLOCK_TIME
from gavelmart.plans.ingest.sql import SHRED_BIDS, SHRED_CATEGORIES, SHRED_ITEMS

STREAM_UNIQUE_BIDS = """
WITH fresh AS (
    FROM bid_attempts
    WHERE item_id IS NOT NULL AND bid_time IS NOT NULL
    QUALIFY bid_time >= max(bid_time) OVER (PARTITION BY item_id ORDER BY seq) - INTERVAL 10 MINUTES
)
SELECT item_id, bid_time, seq, user_id, amount
FROM fresh
QUALIFY seq = min(seq) OVER (PARTITION BY item_id, bid_time)
"""

STREAM_CLOCK_LAG = f"""
SELECT date_trunc('hour', clock_time) AS clock_hour,
       count(*) FILTER (bid_time = clock_time) AS on_time,
       count(*) FILTER (bid_time < clock_time) AS behind,
       count(*) FILTER (bid_time > clock_time) AS ahead,
       greatest(max(epoch_us(clock_time) - epoch_us(bid_time)), 0) // 1000000 AS max_lag_seconds
FROM ({ATTEMPTS_WITH_CLOCK_TIME})
GROUP BY clock_hour
"""

STREAM_LEADING_BIDS = """
SELECT item_id, count(*) AS offers, max(amount) AS top_amount,
       first(user_id ORDER BY amount DESC, seq) AS leader_id,
       first(seq ORDER BY amount DESC, seq) AS leader_seq
FROM (FROM bid_attempts WHERE COLUMNS(*) IS NOT NULL) JOIN auctions USING (item_id)
WHERE (bid_time < started OR bid_time > ends OR user_id = seller_id) IS NOT TRUE
GROUP BY item_id
"""

STREAM_BID_ACTIVITY = """
SELECT item_id, date_trunc('hour', bid_time) AS hour_start, count(*) AS attempts,
       count(DISTINCT user_id) AS bidders, max(amount) AS top_amount
FROM bid_attempts
WHERE item_id IS NOT NULL AND bid_time IS NOT NULL
GROUP BY item_id, hour_start
"""

STREAM_BIDDER_SESSIONS = """
WITH pauses AS (
    SELECT *, bid_time - lag(bid_time) OVER (PARTITION BY user_id ORDER BY bid_time) AS pause
    FROM bid_attempts
    WHERE user_id IS NOT NULL AND bid_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY user_id ORDER BY bid_time) AS session_no
    FROM pauses
)
SELECT user_id, min(bid_time) AS session_start, max(bid_time) AS session_end,
       count(*) AS attempts, count(DISTINCT item_id) AS item_count
FROM numbered
GROUP BY user_id, session_no
"""

STREAM_BID_SURGES = """
SELECT item_id, time_bucket(INTERVAL 10 MINUTES, bid_time) AS window_start, count(*) AS attempts,
       min(amount) AS low_amount, max(amount) AS top_amount
FROM bid_attempts
WHERE item_id IS NOT NULL AND bid_time IS NOT NULL
GROUP BY item_id, window_start
HAVING attempts >= 5
"""

STREAM_MONTHLY_SALES = """
SELECT store_type, dept, date_trunc('month', weekdate)::DATE AS month_start,
       count(*) AS sales_rows, sum(weeklysales)::DECIMAL(28, 2) AS total_sales,
       (sum(weeklysales) FILTER (isholiday))::DECIMAL(28, 2) AS holiday_sales
FROM weekly_sales JOIN stores USING (store) LEFT JOIN holidays USING (weekdate)
WHERE store_type IS NOT NULL
GROUP BY store_type, dept, month_start
"""

STREAM_INGEST_LISTINGS = f"""
SELECT item_id, snapshots, coalesce(categories, 0) AS categories, coalesce(bids, 0) AS bids,
       top_amount, last_bid_time
FROM (SELECT item_id, count(*) AS snapshots FROM ({SHRED_ITEMS}) GROUP BY item_id)
LEFT JOIN (SELECT item_id, count(*) AS categories FROM ({SHRED_CATEGORIES}) GROUP BY item_id)
    USING (item_id)
LEFT JOIN (
    SELECT item_id, count(*) AS bids, max(amount) AS top_amount, max(bid_time) AS last_bid_time
    FROM ({SHRED_BIDS})
    GROUP BY item_id
) USING (item_id)
"""
