"""PII detection for a single text: email addresses, IP addresses, card numbers and phone numbers.

Each kind is scanned independently for leftmost, non-overlapping matches. A match that fails
validation is discarded and its span is not rescanned. Every scan runs in linear time.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Text with none of these characters cannot contain a PII mention.
PII_PREFILTER_PATTERN = "[0-9@]"

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile("[^0-9]+")


class Mention(NamedTuple):
    """A PII span in a text, with the canonical form of its value in `entity`."""

    kind: str
    start: int
    end: int
    entity: str


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield all PII mentions in `PII_KINDS` order, then by `start`. End offsets are exclusive."""
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Mention("ip", *match.span(), ".".join(octets))
    for match in _CARD.finditer(text):
        number = _NO_DIGITS.sub("", match[0])
        if 16 <= len(number) <= 19 and _passes_luhn(number):
            yield Mention("card", *match.span(), number)
    for match in _PHONE.finditer(text):
        number = _NO_DIGITS.sub("", match[0])
        if 8 <= len(number) <= 15:
            yield Mention("phone", *match.span(), number)


def _find_emails(text: str) -> Iterator[Mention]:
    """Yield emails by scanning back from each domain, avoiding quadratic time on long tokens."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        at_index, end = domain.span()
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_CHARACTERS))
        if start < at_index:
            yield Mention("email", start, end, text[start:end].lower())
        min_start = end if start < at_index else at_index


def _passes_luhn(number: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
