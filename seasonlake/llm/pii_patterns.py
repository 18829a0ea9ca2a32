"""Regex detection of PII with a verifiable format: email and IP addresses, card and phone numbers."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A detected entity from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(found: bytes) -> list[int]:
    return [byte - ord("0") for byte in found if ord("0") <= byte <= ord("9")]


def _is_ip(found: bytes) -> bool:
    octets = (octet.lstrip(b"0") or b"0" for octet in found.split(b"."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(found: bytes) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: bytes) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


# The lookbehinds do not affect what matches. They prevent a failed match from being retried at each
# later character of the same run, which would take quadratic time on long runs.
_EMAIL_LOCAL_CHAR = rb"[A-Za-z0-9._%+-]"
_EMAIL = rb"(?:\G|(?<!%b))%b++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++" % (
    _EMAIL_LOCAL_CHAR,
    _EMAIL_LOCAL_CHAR,
)

# Per PII type: prefilter bytes (every match contains at least one), the pattern, and a validator.
_RULES = {
    "email": (b"@", regex.compile(_EMAIL), bool),
    "ip": (b"0123456789", regex.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (b"0123456789", regex.compile(rb"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (b"+", regex.compile(rb"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PII_TYPES = tuple(_RULES)


def find_pattern_spans(text: bytes) -> list[Span]:
    """Return the leftmost non-overlapping matches per PII type, dropping any that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_bytes, pattern, is_valid) in _RULES.items()
        if any(byte in text for byte in prefilter_bytes)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
