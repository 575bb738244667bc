"""Find and mask personal data in text.

Regular expressions propose spans, checksums confirm those that carry one
(Luhn for payment cards, modulo 97 for bank accounts), and words shortly
before a span raise its score. E-mail and IP addresses, cards and
international phone numbers are always reported; formats that other numbers
share (national phone numbers, social security numbers) only when the words
around them speak for it.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column

from closingbell.llm.spans import each_spans, each_text

KINDS = ["email", "ip", "card", "phone", "iban", "local_phone", "ssn"]  # the order at equal starts
CONTEXT_LENGTH = 40
REPORTED_FROM = 0.5

LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", re.ASCII)
IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9]{4})", re.ASCII)
# Characters of an account number by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
# Words that speak for a kind when they stand before it.
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I), "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I), "phone": re.compile(r"phone|tel\b|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank", re.I), "local_phone": re.compile(r"phone|tel\b|call|mobile|fax", re.I),
    "ssn": re.compile(r"\bssn\b|social security|tax", re.I),
}
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "ssn": 0.3}


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> list[tuple[int, int]]:
    """Address spans, found from each @ outwards so that long words cost no more than short ones."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if domain and start < at:
            found.append((start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    return found


def _ibans(text: str) -> list[tuple[int, int]]:
    """Account numbers, each cut to its country's length, as capitals or digits may follow it."""
    found, done = [], 0
    for begun in IBAN_START.finditer(text):
        start = begun.start()
        whole = IBAN.match(text, start) if start >= done else None
        if not whole:
            continue
        places = [at for at in range(start, whole.end()) if text[at] != " "]
        length = IBAN_LENGTHS.get(text[start:start + 2], len(places))
        if length > len(places):
            continue
        end = places[length - 1] + 1
        if (end == whole.end() or text[end] == " ") and passes_mod97(text[start:end].replace(" ", "")):
            found.append((start, end))
            done = end
    return found


def find_personal_data(text: str) -> list[tuple[str, int, int, bool, float, int]]:
    """Spans of ``text`` in order of position, with a score from 0 to 1."""
    found = [(start, end, "email") for start, end in _emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    found += [(*m.span(), "card") for m in CARD.finditer(text)
              if 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    found += [(start, end, "iban") for start, end in _ibans(text)]
    found += [(*m.span(), "local_phone") for m in LOCAL_PHONE.finditer(text)]
    found += [(*m.span(), "ssn") for m in SSN.finditer(text)]
    spans = []
    for start, end, kind in sorted(found, key=lambda f: (f[0], KINDS.index(f[2]))):
        near = CONTEXT[kind].search(text, max(0, start - CONTEXT_LENGTH), start)
        score = min(1.0, BASE_SCORE[kind] + 0.3 * bool(near))
        base = kind in KINDS[:4]
        if base or score >= REPORTED_FROM:
            spans.append((kind, start, end, base, score, None))
    return spans


def mask(text: str) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end, *_ in find_personal_data(text):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def personal_spans(text: Column) -> Column:
    """Personal data of a text column as spans in order of position; null for null, none for empty text."""
    return each_spans(find_personal_data, text)


def masked(text: Column) -> Column:
    """The text with its personal data masked; null for null."""
    return each_text(mask, text, "string")
