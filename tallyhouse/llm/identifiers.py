"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Listed in tie-break order for spans with the same start offset.
IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Prefilter: every numeric identifier lies within one such run, so the other patterns skip the rest.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9+-]{6,}")
# The lookbehind avoids quadratic time: a digit run that fails at its start fails at every offset.
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int
    learned: bool = False


def find_identifier_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each identifier kind that pass validation."""
    yield from _find_email_spans(text)
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            for match in pattern.finditer(text, *numeric_run.span()):
                if is_valid(match[0]):
                    yield Span(kind, *match.span())


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails in linear time by matching each domain and extending left over the local part."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        at_index = domain.start()
        min_start = max(min_start, text.rfind("@", min_start, at_index) + 1)
        start = min_start + len(text[min_start:at_index].rstrip(_LOCAL_PART_CHARS))
        if start < at_index:
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character in string.digits]


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def is_card(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 10 <= len(_extract_digits(number)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP_PATTERN, _is_ip),
    ("card", _CARD_PATTERN, is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
)
