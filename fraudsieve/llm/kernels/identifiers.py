"""Detect PII and secrets in a text, in linear time for each kind."""

import re
import string
from collections.abc import Iterator

# This order breaks ties between spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone", "secret", "protected", "term")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([A-Za-z0-9+/_-]{16,}+)""")
_SECRET_NAME = re.compile(
    r"""(?:token|secret|password|passwd|key)["']? ?$""", re.IGNORECASE
)
_DIGIT = re.compile(r"[0-9]")


def find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each identifier, with offsets in code points.

    Matches of the same kind never overlap, and a match that fails validation is not retried.
    """
    yield from (("email", start, end) for start, end in _find_emails(text))
    if _DIGIT.search(text):
        yield from (
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if _is_ipv4_address(match[0])
        )
        yield from (
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card_number(match[0])
        )
        yield from (
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        )
        yield from (
            ("secret", *match.span(1))
            for match in _ASSIGNED_VALUE.finditer(text)
            if _is_secret(match)
        )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outward from each @. Matching the local part first is quadratic on long words."""
    previous_end = previous_at = 0
    for match in _AT_DOMAIN.finditer(text):
        min_start = max(previous_end, previous_at)
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        previous_at = match.start()
        if start < match.start():
            previous_end = match.end()
            yield start, match.end()


def _extract_digits(text: str) -> list[str]:
    return _DIGIT.findall(text)


def _is_ipv4_address(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card_number(number: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_extract_digits(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[0::2]) + sum(doubled)) % 10 == 0


def _is_secret(value_match: re.Match) -> bool:
    name_match = _SECRET_NAME.search(
        value_match.string, max(value_match.start() - 12, 0), value_match.start()
    )
    return bool(name_match and _DIGIT.search(value_match[1]))
