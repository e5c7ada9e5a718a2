"""Row-by-row Python reference implementations of the order-dependent jobs."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from gavelmart.plans.bidding.clock import CLOCK_START
from tests.support import read_table_rows

# Column positions of each entity's unique keys within its typed row.
UNIQUE_KEYS = {
    "item": [(0,)],
    "category": [(0, 1)],
    "bid": [(0, 1, 2), (0, 3)],
    "user": [(0,)],
}


def admit(data_dir: str, disabled_rules=()) -> list[tuple]:
    """Return `(seq, verdict, price, count)` for each attempt, skipping `disabled_rules`."""
    return [
        verdict[1:] for verdict in admit_by_day(data_dir, lambda _day: disabled_rules)
    ]


def admit_by_day(data_dir: str, get_disabled_rules) -> list[tuple]:
    """Like `admit`, but disable rules per day and prefix each row with the latest tick's date."""
    auctions = {row[0]: row for row in read_table_rows(data_dir, "auctions")}
    users = {row[0] for row in read_table_rows(data_dir, "auction_users")}
    auction_state = {item: (row[2], row[5]) for item, row in auctions.items()}
    bids = read_table_rows(data_dir, "auction_bids")
    seen_times = {(bid[0], bid[3]) for bid in bids}
    seen_keys = {bid[:3] for bid in bids}
    events = read_table_rows(data_dir, "bid_attempts") + read_table_rows(
        data_dir, "clock_ticks"
    )
    clock, latest_tick, verdicts = CLOCK_START, CLOCK_START, []

    def get_rejection_reason(item, user, time, amount) -> str | None:
        if None in (item, user, time, amount):
            return "malformed"
        if item not in auctions or user not in users:
            return "unknown_item" if item not in auctions else "unknown_user"
        buy_price, _, started, ends, seller = auctions[item][4:9]
        price, count = auction_state[item]
        has_state = None not in (price, count)
        is_too_low = has_state and (
            count > 0 and amount <= price or count == 0 and amount < price
        )
        checks = [
            ("clock_match", "clock_mismatch", time != clock),
            ("not_before_start", "before_start", started and time < started),
            ("not_after_end", "after_end", ends and time > ends),
            ("no_self_bid", "self_bid", user == seller),
            (
                "buy_price_closes",
                "closed",
                has_state and price == buy_price and count != 0,
            ),
            ("min_amount", "too_low", is_too_low),
            (None, "dup_time", (item, time) in seen_times),
            (None, "dup_key", (item, user, amount) in seen_keys),
        ]
        return next(
            (
                reason
                for rule, reason, violated in checks
                if violated and rule not in disabled_rules
            ),
            None,
        )

    for seq, *event in sorted(events, key=lambda row: row[0]):
        disabled_rules = get_disabled_rules(latest_tick.date())
        if len(event) == 1:
            latest_tick = max(latest_tick, event[0] or latest_tick)
            if event[0] and (
                event[0] > clock or "forward_only_clock" in disabled_rules
            ):
                clock = event[0]
        elif reason := get_rejection_reason(*event):
            verdicts.append((latest_tick.date(), seq, reason, None, None))
        else:
            item, user, time, amount = event
            price, count = auction_state[item]
            should_count = count is not None and "count_bids" not in disabled_rules
            auction_state[item] = price if "set_price" in disabled_rules else amount, (
                count + 1 if should_count else count
            )
            seen_times.add((item, time))
            seen_keys.add((item, user, amount))
            verdicts.append((latest_tick.date(), seq, "accepted", *auction_state[item]))
    return verdicts


def verdicts_by_auction(data_dir: str) -> dict[int | None, list[tuple]]:
    """Group the results of `admit` by the attempt's item ID, which may be null or unknown."""
    item_by_seq = {
        attempt[0]: attempt[1] for attempt in read_table_rows(data_dir, "bid_attempts")
    }
    grouped = defaultdict(list)
    for verdict in admit(data_dir):
        grouped[item_by_seq[verdict[0]]].append(verdict)
    return grouped


def summarize_bidding(data_dir: str) -> Iterator[tuple]:
    """Yield `(item, price, count, accepted bids, total bids)` for each auction after `admit`."""
    verdicts = verdicts_by_auction(data_dir)
    stored_bid_counts = Counter(
        bid[0] for bid in read_table_rows(data_dir, "auction_bids")
    )
    for item, _, price, _, _, count, *_ in read_table_rows(data_dir, "auctions"):
        accepted = [
            verdict[2:] for verdict in verdicts[item] if verdict[1] == "accepted"
        ]
        yield item, *[(price, count), *accepted][-1], len(accepted), stored_bid_counts[
            item
        ] + len(accepted)


class UniqueKeyTable:
    """In-memory table that enforces an entity's unique keys, ignoring keys that contain a null."""

    def __init__(self, entity: str):
        self.rows = []
        self._keys = UNIQUE_KEYS[entity]
        self._taken = set()

    def insert(self, row: tuple) -> bool:
        """Insert the row unless it violates a unique key, and return whether it was inserted."""
        key_values = [(key, *(row[i] for i in key)) for key in self._keys]
        non_null_keys = {value for value in key_values if None not in value}
        if non_null_keys & self._taken:
            return False
        self._taken |= non_null_keys
        self.rows.append(row)
        return True


def load_sorted(entity: str, rows) -> list[tuple]:
    """Insert rows in ascending order, nulls last, and return those without a key conflict."""
    table = UniqueKeyTable(entity)
    for row in sorted(rows, key=lambda row: [(value is None, value) for value in row]):
        table.insert(row)
    return table.rows


def compute_load_statuses(records) -> list[tuple]:
    """Return the bulk load status of each staged record."""
    tables = {}
    payload_counts = Counter()
    statuses = []
    for record_id, dialect, entity, payload in sorted(
        records, key=lambda row: (row[3], row[0])
    ):
        payload_counts[dialect, entity, payload] += 1
        row = _parse_key_fields(_split_fields(payload), entity, dialect)
        if row is None:
            status = "malformed"
        elif payload_counts[dialect, entity, payload] > 1:
            status = "repeat"
        elif row[0] is None:
            status = "no_key"
        elif (
            (dialect, entity) == ("v2", "item") and None not in row and row[2] <= row[1]
        ):
            status = "check_failed"
        else:
            inserted = tables.setdefault(
                (dialect, entity), UniqueKeyTable(entity)
            ).insert(row)
            status = "loaded" if inserted else "key_conflict"
        statuses.append((record_id, dialect, entity, status))
    return statuses


def split_plain_records(text: str) -> Iterator[tuple[str, str]]:
    """Yield each record of a complete load file, without and with its line terminator."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^"|\r\n]*+)'
    for match in re.finditer(
        rf"({field_pattern}(?:\|{field_pattern})*+|[^\n]*?)\r?\n", text
    ):
        yield match[1], match[0]


def _split_fields(payload: str) -> list[str | None]:
    """Split a payload into unquoted fields, or return an empty list if its quoting is malformed."""
    raw_fields = []
    for token in payload.split("|"):
        if raw_fields and raw_fields[-1].count('"') % 2:
            raw_fields[-1] += "|" + token
        else:
            raw_fields.append(token)
    fields = []
    for token in raw_fields:
        inner = token[1:-1]
        if (
            len(token) > 1
            and token[0] == token[-1] == '"'
            and '"' not in inner.replace('""', "")
        ):
            fields.append(inner.replace('""', '"'))
        elif set(token) & set('"\r\n'):
            return []
        else:
            fields.append(token or None)
    return fields


def _parse_key_fields(fields: list, entity: str, dialect: str) -> tuple | None:
    if len(fields) != {"item": 10, "category": 2}.get(entity, 4):
        return None
    if entity == "user":
        return (fields[0],)
    item = int(fields[0]) if re.fullmatch("-?[0-9]{1,18}", fields[0] or "") else None
    if entity == "item":
        return item, _parse_time(fields[6]), _parse_time(fields[7])
    if entity == "category":
        return item, fields[1]
    time, amount = fields[2:] if dialect == "v1" else fields[:1:-1]
    return item, fields[1], _parse_amount(amount), _parse_time(time)


def _parse_amount(text: str | None) -> Decimal | None:
    if not re.fullmatch(r"-?([0-9]{1,16}(\.[0-9]*)?|\.[0-9]+)", text or ""):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _parse_time(text: str | None) -> datetime | None:
    try:
        time = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return time if str(time) == text else None
