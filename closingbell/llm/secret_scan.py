"""Find credentials in text, including those whose parts only mean something together.

Assigned passwords and tokens, access key ids and long hexadecimal strings are
reported wherever they stand. A user name, a bare 40-character key or a
service address is weak evidence: it is reported only when a part that
completes it stands within the same paragraph, and scores less the further
away that part is. Each text's parts
are sorted by position and joined as intervals, so the cost follows the
number of parts, not of pairs.
"""

from __future__ import annotations

import re
from bisect import bisect_left

from pyspark.sql import Column

from closingbell.llm.spans import each_spans

KINDS = ["assign", "access", "hex", "user", "key", "endpoint"]  # the order at equal starts
ROLE = {"assign": "secret", "hex": "secret", "key": "secret", "access": "id", "user": "id", "endpoint": "place"}
COMPLETED_BY = {"user": ("secret",), "endpoint": ("secret",), "key": ("id", "place")}
NEAR = 200  # characters; beyond, the score falls with the distance

PARAGRAPH_END = re.compile(r"\n[\x20\t\r]*\n")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
USER = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""",
                  re.IGNORECASE | re.ASCII)
KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
ENDPOINT = re.compile(r"\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[^\s\"'<>]+", re.ASCII)


def _parts(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every strong part and weak candidate."""
    found = [(*m.span(), "hex") for m in HEX.finditer(text)]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(*m.span(), "key") for m in KEY.finditer(text)
              if not m[0].isalpha() and not m[0].isdigit() and m[0].lower() != m[0] != m[0].upper()]
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        found += [(*m.span(), "user") for m in USER.finditer(text)]
        found += [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)]
    return sorted(found, key=lambda part: (part[0], KINDS.index(part[2])))


def find_secrets(text: str) -> list[tuple[str, int, int, bool, float, int]]:
    """Spans of ``text`` in order; ``link`` is the start of the nearest part in the paragraph that completes one."""
    parts = _parts(text)
    ends = [m.start() for m in PARAGRAPH_END.finditer(text)] if any(kind in COMPLETED_BY for _, _, kind in parts) else []
    by_start, by_end = {}, {}
    for role in {ROLE[kind] for _, _, kind in parts}:
        own = [part[:2] for part in parts if ROLE[part[2]] == role]
        by_start[role], by_end[role] = own, sorted((end, start) for start, end in own)
    spans = []
    for start, end, kind in parts:
        if kind not in COMPLETED_BY:
            spans.append((kind, start, end, True, 1.0, None))
            continue
        paragraph = bisect_left(ends, start)
        low, high = ends[paragraph - 1] if paragraph else -1, ends[paragraph] if paragraph < len(ends) else len(text)
        near = []  # a part inside or around the candidate says nothing about it: many addresses hold digests
        for role in COMPLETED_BY[kind]:
            before, after = by_end.get(role, []), by_start.get(role, [])
            last, first = bisect_left(before, (start + 1,)) - 1, bisect_left(after, (end,))
            if last >= 0 and before[last][0] > low:
                near.append((start - before[last][0], before[last][1]))
            if first < len(after) and after[first][0] < high:
                near.append((after[first][0] - end, after[first][0]))
        if near:
            distance, link = min(near)
            spans.append((kind, start, end, False, 0.5 * NEAR / max(NEAR, distance), link))
    return spans


def secret_spans(text: Column) -> Column:
    """Secrets of a text column as spans in order of position; null for null, none for empty text."""
    return each_spans(find_secrets, text)
