"""Detect PII that a regular expression and a validation check can recognise without context.

Each kind is matched from left to right without overlap, and a match that fails validation is
discarded entirely. All searches take linear time, even on very long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

Range = tuple[int, int]

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Range]:
    """Find e-mail addresses: match ``@`` and a dotted domain, then scan back for the local part."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_CHARACTERS))
        if start < at_index:
            yield start, domain.end()
        min_start = domain.end() if start < at_index else at_index + 1


def ip_addresses(text: str) -> Iterator[Range]:
    """Find IPv4 addresses: four dot-separated numbers, each at most 255."""
    for match in _IPV4_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def card_numbers(text: str) -> Iterator[Range]:
    """Find 16 to 19 digits, optionally grouped by spaces or hyphens, that pass the Luhn check."""
    for match in _DIGIT_GROUPS_PATTERN.finditer(text):
        digits = _extract_digits(match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def phone_numbers(text: str) -> Iterator[Range]:
    """Find international phone numbers: a plus sign and 8 to 15 digits, with common separators."""
    return (
        match.span()
        for match in _PHONE_PATTERN.finditer(text)
        if 8 <= len(_extract_digits(match[0])) <= 15
    )


PATTERN_DETECTORS = {
    "email": emails,
    "ip": ip_addresses,
    "card": card_numbers,
    "phone": phone_numbers,
}


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) in code points, ordered by kind, then start. Kinds may overlap."""
    return [
        (kind, *span)
        for kind, detector in PATTERN_DETECTORS.items()
        for span in detector(text)
    ]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    doubled = [sum(divmod(2 * value, 10)) for value in values[1::2]]
    return sum(values[::2] + doubled) % 10 == 0
