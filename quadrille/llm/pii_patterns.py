"""Regex detection of PII identifiable by format alone. Every search is linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "user", "secret")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Only try the first digit of a number: if no address matches there, none can match at a later digit.
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS_TABLE = str.maketrans("", "", " ().+-")


class Span(NamedTuple):
    """A PII span from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) << (position & 1) for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _is_ip(found: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    return 14 <= len(
        digits := found.translate(_STRIP_SEPARATORS_TABLE)
    ) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 10 <= len(found.translate(_STRIP_SEPARATORS_TABLE)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each ``@``, since any word could start a local part."""
    cursor = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield Span("email", start, cursor := domain.end())
        else:
            cursor = domain.start()


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind and return those that pass validation:
    IPv4 octets up to 255, Luhn-valid cards of 14 to 19 digits, phones of 10 to 15 digits after a ``+``.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
