"""Rule-based PII detection using regular expressions and validation checks. All searches run in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# The local part of an email address is found by scanning backwards from the @.
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_IP_PART = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def is_ip(text: str) -> bool:
    """Return whether the text is an IPv4 address: four dot-separated numbers from 0 to 255."""
    octets = text.split(".", 4)
    return len(octets) == 4 and all(
        octet and _IP_PART.fullmatch(octet) for octet in octets
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        at_pos = domain.start()
        start = min_start + len(text[min_start:at_pos].rstrip(_LOCAL_PART))
        if start < at_pos:
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < at_pos else at_pos + 1


def find_base_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped without
    retrying a shorter one.
    """
    spans = list(_find_email_spans(text))
    spans += [
        Span("ip", *match.span()) for match in _IP.finditer(text) if is_ip(match[0])
    ]
    for match in _CARD.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *match.span()))
    spans += [
        Span("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 10 <= len(extract_digits(match[0])) <= 15
    ]
    return spans
