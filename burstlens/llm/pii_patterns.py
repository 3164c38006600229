"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Pattern:
    """Finds the leftmost, non-overlapping matches of ``regex`` that pass the ``valid`` check.

    ``run`` matches the leading part of ``regex``. If no match begins at the start of such a run,
    none can begin inside it, so the search skips the run and stays linear in the text length.
    """

    kind: str
    regex: str
    run: str
    valid: Callable[[str], bool]

    def spans(self, text: str) -> list[Span]:
        matches = re.finditer(f"(?P<whole>{self.regex})|{self.run}", text)
        return [
            Span(self.kind, *m.span()) for m in matches if self._accepts(m["whole"])
        ]

    def _accepts(self, match: str | None) -> bool:
        return match is not None and self.valid(match)


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


PATTERNS = (
    Pattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "[A-Za-z0-9._%+-]+",
        bool,
    ),
    Pattern("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "[0-9]+", _is_ip),
    Pattern("card", r"[0-9]([\x20-]?[0-9])+", "[0-9]", _is_card),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", _is_phone),
)


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's spans, prefiltering with Arrow's regex engine since few texts match."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for pattern in PATTERNS:
        has_match = pc.match_substring_regex(texts, pattern.regex).fill_null(False)
        for row in np.flatnonzero(has_match):
            spans[row] += pattern.spans(texts[row].as_py())
    return spans
