"""DuckDB SQL reference queries that independently verify the Spark bidding jobs.

Bid admission is sequential and has no query here; the tests compare it with a plain loop.
"""

_CLOCK_START = "TIMESTAMP '2001-12-20 00:00:01'"

ADVANCE_CLOCK = f"""
WITH steps AS (
    SELECT *, greatest({_CLOCK_START}, max(tick_time) OVER (ORDER BY seq)) AS clock_after FROM clock_ticks
)
SELECT seq, tick_time, clock_after > lag(clock_after, 1, {_CLOCK_START}) OVER (ORDER BY seq) AS accepted,
       clock_after
FROM steps
"""

ATTEMPTS_WITH_CLOCK_TIME = f"""
SELECT attempt.seq, bid_time, coalesce(clock_after, {_CLOCK_START}) AS clock_time
FROM bid_attempts AS attempt ASOF LEFT JOIN ({ADVANCE_CLOCK}) AS tick ON attempt.seq > tick.seq
WHERE bid_time IS NOT NULL
"""

RULE_CLOCK_MATCH = f"""
SELECT *, if(bid_time < clock_time, 'behind', 'ahead') AS direction
FROM ({ATTEMPTS_WITH_CLOCK_TIME})
WHERE bid_time <> clock_time
"""

SCREEN_ATTEMPTS = """
SELECT seq, item_id,
       (bid_time < started) IS TRUE AS before_start,
       (bid_time > ends) IS TRUE AS after_end,
       (user_id = seller_id) IS TRUE AS self_bid,
       (currently = buy_price AND number_of_bids <> 0) IS TRUE AS closed,
       (number_of_bids >= 0 AND amount - currently < 0.01 * sign(number_of_bids)) IS TRUE AS too_low
FROM bid_attempts JOIN auctions USING (item_id)
WHERE before_start OR after_end OR self_bid OR closed OR too_low
"""

UPDATE_PRICE_AND_COUNT = """
WITH placed AS (FROM bid_attempts WHERE COLUMNS(*) IS NOT NULL)
SELECT item_id, coalesce(last(amount ORDER BY seq), any_value(currently)) AS currently,
       (any_value(number_of_bids) + count(seq))::INT AS number_of_bids, count(seq) AS added
FROM auctions LEFT JOIN placed USING (item_id)
GROUP BY item_id
"""

ATTEMPTS_WITH_AUCTION_DETAILS = """
SELECT seq, item_id, seller_id, started, ends,
       (SELECT rating FROM auction_users WHERE user_id = bid_attempts.user_id) AS bidder_rating,
       (SELECT rating FROM auction_users WHERE user_id = seller_id) AS seller_rating
FROM bid_attempts LEFT JOIN auctions USING (item_id)
"""

NEW_BIDDER_ATTEMPTS = """
SELECT seq, item_id, user_id
FROM bid_attempts AS attempt
WHERE user_id NOT IN (SELECT user_id FROM auction_bids WHERE item_id = attempt.item_id)
"""

BID_HISTORY = """
SELECT seq, item_id, row_number() OVER arrival AS offer_no, amount,
       amount::DECIMAL(27, 2) - lag(amount) OVER arrival AS amount_change,
       max(amount) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
       (amount > best_before) IS NOT FALSE AS takes_lead
FROM bid_attempts
WHERE item_id IS NOT NULL AND amount IS NOT NULL
WINDOW arrival AS (PARTITION BY item_id ORDER BY seq)
"""
