"""Personal data that fixed patterns recognise: e-mail addresses, IP addresses, cards, phones.

Every function returns the (start, end) of its spans in code points, leftmost first and without
overlap; a match that fails its check is dropped. All run in time linear in the text.
"""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behinds keep a search from starting again inside digits that it has tried already.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the digits' check sum, with every second one from the right doubled, ends in 0."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def is_card(text: str) -> bool:
    digits = "".join(_DIGITS.findall(text)) if len(text) < 40 else ""
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in text.split("."))


def is_phone(text: str) -> bool:
    return 8 <= sum(map(len, _DIGITS.findall(text))) <= 15


def emails(text: str) -> list[tuple[int, int]]:
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            spans.append((start, free))
        at = text.find("@", max(free, at + 1))
    return spans


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every span that the patterns recognise, by kind, then start."""
    found = [("email", *s) for s in emails(text)]
    if _DIGITS.search(text):
        for kind, pattern, check in (("ip", _IP, is_ip), ("card", _CARD, is_card), ("phone", _PHONE, is_phone)):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if check(m[0])]
    return found
