"""DuckDB reference queries used to independently validate the Spark auction jobs."""

USER_COUNT = "SELECT count(*) AS users FROM auction_users"

USERS_IN_LOCATION = f"{USER_COUNT} WHERE user_location = 'New York'"

ITEMS_WITH_N_CATEGORIES = """
WITH filed AS (SELECT item_id, count(DISTINCT category) AS n FROM auction_categories GROUP BY ALL)
SELECT count(item_id) FILTER (n = 4) AS item_count FROM filed
"""

HIGHEST_PRICED_ITEM = """
SELECT item_id, currently FROM auctions
QUALIFY row_number() OVER (ORDER BY currently DESC NULLS LAST, item_id) = 1
"""

HIGH_RATED_SELLERS = """
SELECT count(*) FILTER (rating > 1000) AS sellers
FROM auction_users SEMI JOIN auctions ON user_id = seller_id
"""

SELLERS_WHO_BID = """
SELECT count(*) AS users FROM (
    SELECT user_id FROM auction_users
    INTERSECT SELECT seller_id FROM auctions
    INTERSECT SELECT user_id FROM auction_bids
)
"""

CATEGORIES_WITH_HIGH_BID = """
SELECT count(DISTINCT category) AS categories
FROM auction_categories SEMI JOIN (FROM auction_bids WHERE amount > 100) USING (item_id)
"""

MARKETPLACE_REPORT = f"""
SELECT ({USER_COUNT}) AS users, ({USERS_IN_LOCATION}) AS users_in_location,
       ({ITEMS_WITH_N_CATEGORIES}) AS four_category_items,
       (SELECT item_id FROM ({HIGHEST_PRICED_ITEM})) AS top_item_id,
       ({HIGH_RATED_SELLERS}) AS high_rated_sellers, ({SELLERS_WHO_BID}) AS sellers_who_bid,
       ({CATEGORIES_WITH_HIGH_BID}) AS high_bid_categories
"""

AUDIT_PRIMARY_KEYS = """
WITH keyed AS (
    SELECT 'item' AS entity, item_id, item_id IS NULL AS has_null FROM auctions
    UNION ALL BY NAME
    SELECT 'category' AS entity, item_id, category, item_id IS NULL OR category IS NULL AS has_null
    FROM auction_categories
    UNION ALL BY NAME
    SELECT 'bid' AS entity, item_id, user_id, amount,
           item_id IS NULL OR user_id IS NULL OR amount IS NULL AS has_null
    FROM auction_bids
    UNION ALL BY NAME
    SELECT 'user' AS entity, user_id, user_id IS NULL AS has_null FROM auction_users
)
SELECT entity, item_id, category, user_id, amount, count(*) AS row_count, has_null
FROM keyed
GROUP BY entity, item_id, category, user_id, amount, has_null
HAVING count(*) > 1 OR has_null
"""

AUDIT_UNIQUE_BID_TIMES = """
SELECT item_id, bid_time, count(*) AS row_count, count(DISTINCT user_id) AS bidders
FROM auction_bids
WHERE item_id IS NOT NULL AND bid_time IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
"""

AUDIT_FOREIGN_KEYS = """
SELECT link, item_id, user_id, category, amount, bid_time FROM (
    SELECT 'item_seller' AS link, item_id, seller_id AS user_id
    FROM auctions ANTI JOIN auction_users ON seller_id = user_id WHERE seller_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'category_item' AS link, *
    FROM auction_categories ANTI JOIN auctions USING (item_id) WHERE item_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'bid_item' AS link, *
    FROM auction_bids ANTI JOIN auctions USING (item_id) WHERE item_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'bid_user' AS link, *
    FROM auction_bids ANTI JOIN auction_users USING (user_id) WHERE user_id IS NOT NULL
)
"""

AUDIT_AUCTION_DATES = (
    "SELECT item_id, started, ends FROM auctions WHERE ends <= started"
)

_COMPLETE_BIDS = "SELECT DISTINCT * FROM auction_bids WHERE COLUMNS(*) IS NOT NULL"

AUDIT_LOADED_BIDS = f"""
WITH bids AS ({_COMPLETE_BIDS}), flags AS (
    SELECT bid.*,
           (bid.bid_time < started) IS TRUE AS before_start,
           (bid.bid_time > ends) IS TRUE AS after_end,
           (bid.user_id = seller_id) IS TRUE AS self_bid,
           (bid.amount < first_bid) IS TRUE AS below_opening,
           bool_or(earlier.amount >= bid.amount) IS TRUE AS not_rising,
           bool_or(earlier.amount = buy_price) IS TRUE AS after_purchase
    FROM bids AS bid
    JOIN auctions ON auctions.item_id = bid.item_id
    LEFT JOIN bids AS earlier ON earlier.item_id = bid.item_id AND earlier.bid_time < bid.bid_time
    GROUP BY ALL
)
FROM flags
WHERE before_start OR after_end OR self_bid OR below_opening OR not_rising OR after_purchase
"""

RECONCILE_AUCTION_COUNTERS = f"""
SELECT item_id, number_of_bids, count(amount) AS counted_bids, currently,
       coalesce(first(amount ORDER BY bid_time DESC, amount DESC), first_bid) AS expected_price
FROM auctions LEFT JOIN ({_COMPLETE_BIDS}) USING (item_id)
GROUP BY item_id, number_of_bids, currently, first_bid
HAVING number_of_bids IS DISTINCT FROM counted_bids OR currently IS DISTINCT FROM expected_price
"""

AUCTION_WINNERS = f"""
SELECT item_id,
       CASE WHEN amount IS NULL THEN 'unsold' WHEN amount = buy_price THEN 'bought' ELSE 'won' END
           AS outcome,
       user_id AS winner_id, amount AS price
FROM auctions LEFT JOIN ({_COMPLETE_BIDS}) USING (item_id)
WHERE ends < TIMESTAMP '2001-12-20 00:00:01' OR (currently = buy_price AND number_of_bids <> 0)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY amount DESC, bid_time, user_id) = 1
"""

SELLER_SCORECARD = """
WITH sold AS (
    SELECT seller_id, count(bid.item_id) AS bids, max(amount) AS top
    FROM auctions LEFT JOIN auction_bids AS bid ON bid.item_id = auctions.item_id
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id, auctions.item_id
), audience AS (
    SELECT seller_id, user_id, count(DISTINCT item_id) AS items
    FROM auction_bids JOIN auctions USING (item_id)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, (SELECT rating FROM auction_users WHERE user_id = seller_id) AS rating,
       count(*) AS auction_count, count(*) FILTER (bids > 0) AS with_bids,
       sum(top)::DECIMAL(28, 2) AS top_bid_total,
       (SELECT count(*) FROM audience WHERE audience.seller_id = sold.seller_id) AS bidders,
       (SELECT count(*) FROM audience WHERE audience.seller_id = sold.seller_id AND items > 1)
           AS repeat_bidders
FROM sold
GROUP BY seller_id
"""

_CATEGORIZED_AUCTIONS = """
FROM (SELECT DISTINCT * FROM auction_categories WHERE category IS NOT NULL)
JOIN auctions USING (item_id)
"""

CATEGORY_MARKET_SUMMARY = f"""
SELECT category, count(*) AS auction_count, count(DISTINCT seller_id) AS sellers,
       count(*) FILTER (item_id IN (SELECT item_id FROM auction_bids)) / count(*) AS bid_share,
       median(currently::DOUBLE) AS median_price, max(currently) AS top_price
{_CATEGORIZED_AUCTIONS}
GROUP BY category
"""

TOP_AUCTIONS_PER_CATEGORY = f"""
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY currently DESC NULLS LAST, item_id))::INT
           AS place,
       item_id, currently
{_CATEGORIZED_AUCTIONS}
QUALIFY place <= 10
"""

MUTUAL_BIDDING_PAIRS = """
WITH trade AS (
    SELECT user_id, seller_id, count(DISTINCT item_id) AS items
    FROM auction_bids JOIN auctions USING (item_id)
    GROUP BY ALL
)
SELECT a.user_id AS user_a, b.user_id AS user_b, a.items AS a_on_b, b.items AS b_on_a
FROM trade AS a JOIN trade AS b ON a.user_id = b.seller_id AND a.seller_id = b.user_id
WHERE a.user_id < b.user_id
"""

OVERLAPPING_SELLER_AUCTIONS = """
WITH held AS (FROM auctions WHERE seller_id IS NOT NULL AND started < ends)
SELECT own.item_id, own.seller_id, count(rival.item_id) AS rivals,
       min(rival.first_bid) AS lowest_rival_opening
FROM held AS own LEFT JOIN held AS rival
  ON rival.seller_id = own.seller_id AND rival.item_id <> own.item_id
 AND rival.started <= own.ends AND rival.ends >= own.started
GROUP BY own.item_id, own.seller_id
"""
