"""Pattern-based PII detectors. Each finds its leftmost non-overlapping matches in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

from rowtide.llm.spans import Detector

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backwards from each domain, since a forward search is quadratic in word length."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _checked(prefilter: str, pattern: str, is_valid: Callable[[str], bool]) -> Detector:
    return Detector(
        prefilter,
        lambda text: (
            match.span() for match in re.finditer(pattern, text) if is_valid(match[0])
        ),
    )


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    """Check that the text has 12 to 19 digits and a valid Luhn checksum."""
    digits = [int(character) for character in reversed(text) if character.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15


PATTERNS = {
    "email": Detector("@", _find_email_spans),
    "ip": _checked(
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
    ),
    "card": _checked(
        r"[0-9]([ -]?[0-9]){11}", r"[0-9](?:[ -]?[0-9])++", _is_card_number
    ),
    "phone": _checked(r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
