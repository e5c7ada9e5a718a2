"""DuckDB reference queries used to independently verify the Spark ingest jobs.

Loads that enforce both bid keys are sequential and have no reference query here; the tests compare
them against a plain loop instead.
"""


def _parse_integer(expr: str, sql_type: str = "INT") -> str:
    return f"if(regexp_full_match({expr}, '-?[0-9]+'), TRY_CAST({expr} AS {sql_type}), NULL)"


def _parse_amount(expr: str) -> str:
    pattern = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)"
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS DECIMAL(18, 2)), NULL)"


def _parse_dollars(expr: str) -> str:
    return _parse_amount(f"regexp_replace({expr}, '[^0-9.]', '', 'g')")


def _parse_listing_time(expr: str) -> str:
    pattern = (
        r"(?s)\s*([A-Z][a-z]{2}|\d\d)-(\d\d)-(\d\d) ([0-2]\d:\d\d:[0-5]\d)( .*|\s*)"
    )
    year_first = rf"regexp_replace({expr}, '^{pattern}$', '20\3 \1 \2 \4')"
    parsed = f"try_strptime({year_first}, ['%Y %b %d %H:%M:%S', '%Y %m %d %H:%M:%S'])"
    return f"if(regexp_full_match({expr}, '{pattern}'), {parsed}, NULL)"


def _parse_iso_time(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d"
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"if(regexp_full_match({expr}, '{pattern}'), {parsed}, NULL)"


_FILES = """
SELECT file_name, if(json_valid(body), body, '{}')::JSON -> '$.Items' AS items,
       CASE WHEN file_name NOT LIKE '_%.json' THEN 'skipped'
            WHEN json_type(items) = 'ARRAY' THEN 'read' ELSE 'broken' END AS status
FROM auction_files
"""

_LISTINGS = f"""
SELECT file_name, listing_no, doc, {_parse_integer("doc ->> 'ItemID'", "BIGINT")} AS item_id,
       list_filter(json_extract(doc, '$.Bids[*].Bid'), lambda bid: json_type(bid) = 'OBJECT')
           AS bids
FROM (
    SELECT file_name, unnest(json_extract(items, '$[*]')) AS doc,
           generate_subscripts(json_extract(items, '$[*]'), 1)::INT AS listing_no
    FROM ({_FILES}) WHERE status = 'read'
)
WHERE json_type(doc) = 'OBJECT'
"""

_LISTINGS_WITH_ID = f"FROM ({_LISTINGS}) WHERE item_id IS NOT NULL"

READ_AUCTION_JSON = f"""
SELECT file_name, listing_no, doc ->> 'ItemID' AS item_text, doc ->> 'Name' AS item_name,
       doc ->> 'Currently' AS price_text, doc ->> 'Started' AS started_text,
       doc ->> '$.Seller.UserID' AS seller_id,
       coalesce(json_array_length(doc, 'Category'), 0)::INT AS category_entries,
       coalesce(json_array_length(doc, 'Bids'), 0)::INT AS bid_entries
FROM ({_LISTINGS})
"""

AUCTION_FILE_INTAKE = f"""
SELECT file_name, status, count(doc) AS listings, count(doc) - count(item_id) AS without_id,
       count(doc) FILTER (
           {_parse_integer("doc ->> 'Number_of_Bids'")}
           IS DISTINCT FROM coalesce(json_array_length(doc, 'Bids'), 0)
       ) AS count_mismatches
FROM (SELECT file_name, status FROM ({_FILES})) LEFT JOIN ({_LISTINGS}) USING (file_name)
GROUP BY file_name, status
"""

CLEAN_MONEY = f"""
SELECT raw_text, {_parse_dollars("raw_text")} AS amount, count(*) AS occurrences
FROM (
    SELECT unnest((doc ->> ['Currently', 'First_Bid', 'Buy_Price'])
                  || (doc ->> '$.Bids[*].Bid.Amount')) AS raw_text
    FROM ({_LISTINGS})
)
WHERE raw_text IS NOT NULL
GROUP BY raw_text
"""

CLEAN_TIMESTAMPS = f"""
SELECT raw_text, {_parse_listing_time("raw_text")} AS parsed_time, count(*) AS occurrences
FROM (
    SELECT unnest((doc ->> ['Started', 'Ends']) || (doc ->> '$.Bids[*].Bid.Time')) AS raw_text
    FROM ({_LISTINGS})
)
WHERE raw_text IS NOT NULL
GROUP BY raw_text
"""

SHRED_ITEMS = f"""
SELECT DISTINCT item_id, doc ->> 'Name' AS item_name,
       {_parse_dollars("doc ->> 'Currently'")} AS currently,
       {_parse_dollars("doc ->> 'First_Bid'")} AS first_bid,
       {_parse_dollars("doc ->> 'Buy_Price'")} AS buy_price,
       {_parse_integer("doc ->> 'Number_of_Bids'")} AS number_of_bids,
       {_parse_listing_time("doc ->> 'Started'")} AS started,
       {_parse_listing_time("doc ->> 'Ends'")} AS ends,
       doc ->> '$.Seller.UserID' AS seller_id, doc ->> 'Description' AS description
{_LISTINGS_WITH_ID}
"""

SHRED_CATEGORIES = f"""
SELECT DISTINCT * FROM (SELECT item_id, unnest(doc ->> '$.Category[*]') AS category {_LISTINGS_WITH_ID})
WHERE category IS NOT NULL
"""

SHRED_BIDS = f"""
SELECT DISTINCT item_id, bid ->> '$.Bidder.UserID' AS user_id,
       {_parse_dollars("bid ->> 'Amount'")} AS amount, {_parse_listing_time("bid ->> 'Time'")} AS bid_time
FROM (SELECT item_id, unnest(bids) AS bid {_LISTINGS_WITH_ID})
"""

SHRED_USERS = f"""
SELECT DISTINCT person ->> 'UserID' AS user_id, {_parse_integer("person ->> 'Rating'")} AS rating,
       place ->> 'Location' AS user_location, place ->> 'Country' AS country
FROM (
    SELECT doc -> 'Seller' AS person, doc AS place {_LISTINGS_WITH_ID}
    UNION ALL
    SELECT bid -> 'Bidder', bid -> 'Bidder' FROM (SELECT unnest(bids) AS bid {_LISTINGS_WITH_ID})
)
WHERE user_id IS NOT NULL
"""

DEDUP_USERS_BY_KEY = f"""
SELECT *, count(*) OVER (PARTITION BY user_id) AS variants,
       row_number() OVER (PARTITION BY user_id ORDER BY rating, user_location, country) = 1 AS kept
FROM ({SHRED_USERS})
"""

DEDUP_BID_ROWS = "SELECT *, count(*) AS copies FROM auction_bids GROUP BY ALL"

MERGE_NEW_LISTINGS = f"""
WITH newest AS (
    FROM ({SHRED_ITEMS})
    QUALIFY row_number() OVER (
        PARTITION BY item_id
        ORDER BY number_of_bids DESC NULLS LAST,
                 item_name, currently, first_bid, buy_price, started, ends, seller_id, description
    ) = 1
), changes AS (
    SELECT newest.*, if(auctions.item_id IS NULL, 'inserted', 'updated') AS outcome
    FROM newest LEFT JOIN auctions ON auctions.item_id = newest.item_id
    WHERE auctions.item_id IS NULL OR newest.number_of_bids > auctions.number_of_bids
)
FROM changes UNION ALL SELECT *, 'kept' FROM auctions ANTI JOIN changes USING (item_id)
"""

_BOTH_DIALECTS = "unnest(['v1', 'v2']) AS dialect, unnest(['None', 'empty']) AS no_text"


def _unquoted_field(expr: str) -> str:
    return f"coalesce({expr}::VARCHAR, '')"


def _quoted_field(expr: str) -> str:
    return f"""coalesce('"' || replace({expr}::VARCHAR, '"', '""') || '"', '')"""


def _quoted_field_with_null_marker(expr: str) -> str:
    return _quoted_field(f"coalesce({expr}, no_text)")


CONVERT_JSON_TO_STAGING = f"""
SELECT dialect, 'item' AS entity,
       concat_ws('|', item_id, {_quoted_field("item_name")}, {_unquoted_field("currently")}, {_unquoted_field("first_bid")},
                 coalesce(buy_price::VARCHAR, if(dialect = 'v1', 'None', '-999')),
                 {_unquoted_field("number_of_bids")}, {_quoted_field("started")}, {_quoted_field("ends")},
                 {_quoted_field("seller_id")}, {_quoted_field_with_null_marker("description")}) AS payload
FROM (SELECT *, {_BOTH_DIALECTS} FROM ({SHRED_ITEMS}))
UNION
SELECT dialect, 'category', concat_ws('|', item_id, {_quoted_field("category")})
FROM (SELECT *, {_BOTH_DIALECTS} FROM ({SHRED_CATEGORIES}))
UNION
SELECT dialect, 'bid', concat_ws('|', item_id, {_quoted_field("user_id")},
                                 if(dialect = 'v2', {_unquoted_field("amount")}, NULL), {_quoted_field("bid_time")},
                                 if(dialect = 'v1', {_unquoted_field("amount")}, NULL))
FROM (SELECT *, {_BOTH_DIALECTS} FROM ({SHRED_BIDS}))
UNION
SELECT dialect, 'user', concat_ws('|', {_quoted_field("user_id")},
                                  if(dialect = 'v2', {_unquoted_field("rating")}, NULL),
                                  {_quoted_field_with_null_marker("user_location")}, {_quoted_field_with_null_marker("country")},
                                  if(dialect = 'v1', {_unquoted_field("rating")}, NULL))
FROM (SELECT *, {_BOTH_DIALECTS} FROM ({SHRED_USERS}))
"""

DELIMITED_ROUND_TRIP = f"""
SELECT dialect, item_id, item_name, currently, first_bid,
       if(dialect = 'v2' AND buy_price = -999, NULL, buy_price) AS buy_price, number_of_bids,
       date_trunc('second', started) AS started, date_trunc('second', ends) AS ends, seller_id,
       nullif(description, no_text) AS description
FROM (SELECT *, {_BOTH_DIALECTS} FROM auctions)
"""

_FIELD_PATTERN = r'("([^"]|"")*"|[^"|\r\n]*)\|'

_WELL_FORMED_RECORDS = f"""
SELECT record_id, dialect, entity, if(dialect = 'v1', 'None', 'empty') AS no_text,
       list_transform(
           regexp_extract_all(payload || '|', '{_FIELD_PATTERN}', 1),
           lambda raw: if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
       ) AS field
FROM staging_records
WHERE regexp_full_match(payload || '|', '({_FIELD_PATTERN})*')
  AND len(field) = CASE entity WHEN 'item' THEN 10 WHEN 'category' THEN 2 ELSE 4 END
"""

READ_STAGED_ITEMS = rf"""
SELECT record_id, {_parse_integer("field[1]", "BIGINT")} AS item_id, field[2] AS item_name,
       {_parse_amount("field[3]")} AS currently, {_parse_amount("field[4]")} AS first_bid,
       if(dialect = 'v2' AND regexp_full_match(field[5], '-999(\.0*)?'),
          NULL, {_parse_amount("field[5]")}) AS buy_price,
       {_parse_integer("field[6]")} AS number_of_bids,
       {_parse_iso_time("field[7]")} AS started, {_parse_iso_time("field[8]")} AS ends,
       field[9] AS seller_id, nullif(field[10], no_text) AS description
FROM ({_WELL_FORMED_RECORDS})
WHERE entity = 'item'
"""

MERGE_STAGED_USERS = f"""
WITH latest AS (
    SELECT field[1] AS user_id, {_parse_integer("field[if(dialect = 'v1', 4, 2)]")} AS rating,
           nullif(field[if(dialect = 'v1', 2, 3)], no_text) AS user_location,
           nullif(field[if(dialect = 'v1', 3, 4)], no_text) AS country
    FROM ({_WELL_FORMED_RECORDS})
    WHERE entity = 'user' AND field[1] IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY field[1])
), changes AS (FROM latest EXCEPT FROM auction_users)
SELECT *, if(user_id IN (SELECT user_id FROM auction_users), 'updated', 'inserted') AS outcome
FROM changes
UNION ALL SELECT *, 'kept' FROM auction_users ANTI JOIN changes USING (user_id)
"""

VALIDATE_STAGED_BATCH = f"""
WITH batch AS (
    SELECT *, {_parse_integer("field[1]", "BIGINT")}::VARCHAR AS item_key FROM ({_WELL_FORMED_RECORDS})
), parents(parent, missing_key) AS (
    SELECT 'item', item_id::VARCHAR FROM auctions
    UNION SELECT 'item', item_key FROM batch WHERE entity = 'item'
    UNION SELECT 'user', user_id FROM auction_users
    UNION SELECT 'user', field[1] FROM batch WHERE entity = 'user'
), links(record_id, link, parent, missing_key) AS (
    SELECT record_id, 'item_seller', 'user', field[9] FROM batch WHERE entity = 'item'
    UNION ALL SELECT record_id, 'bid_user', 'user', field[2] FROM batch WHERE entity = 'bid'
    UNION ALL SELECT record_id, entity || '_item', 'item', item_key FROM batch
              WHERE entity IN ('category', 'bid')
)
SELECT record_id, link, missing_key
FROM links ANTI JOIN parents USING (parent, missing_key)
WHERE missing_key IS NOT NULL
"""


def _format_dollars(expr: str) -> str:
    dollars_and_cents = f"floor({expr})::BIGINT, ({expr} % 1 * 100)::BIGINT"
    return f"if({expr} >= 0, format('${{:,}}.{{:02d}}', {dollars_and_cents}), NULL)"


EXPORT_AUCTION_JSON = f"""
WITH filed AS (
    SELECT item_id, list_sort(list(DISTINCT category)) AS categories
    FROM auction_categories WHERE category IS NOT NULL GROUP BY item_id
), placed AS (
    SELECT item_id,
           list(user_id ORDER BY bid_time, amount, user_id) AS bidders,
           list(rating::VARCHAR ORDER BY bid_time, amount, user_id) AS ratings,
           list({_format_dollars("amount")} ORDER BY bid_time, amount, user_id) AS amounts
    FROM (SELECT DISTINCT * FROM auction_bids) LEFT JOIN auction_users USING (user_id)
    GROUP BY item_id
)
SELECT item_id, {_format_dollars("currently")} AS currently_text,
       if(year(ends) BETWEEN 2000 AND 2099, strftime(ends, '%b-%d-%y %H:%M:%S'), NULL) AS ends_text,
       user_location AS seller_location, coalesce(categories, []) AS categories,
       coalesce(bidders, []) AS bidders, coalesce(ratings, []) AS bidder_ratings,
       coalesce(amounts, []) AS bid_amounts
FROM auctions LEFT JOIN auction_users ON user_id = seller_id
LEFT JOIN filed USING (item_id) LEFT JOIN placed USING (item_id)
"""
