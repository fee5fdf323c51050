"""Personal data in texts, plain and disguised.

Plain addresses and numbers are found in the text as it is.  Disguised ones
("name [at] host dot org", look-alike letters, spelled digits) are first
rewritten by a transducer that remembers which source characters each written
character comes from; what is then found is mapped back to the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters of other scripts, and signs, that look like a Latin letter, digit or mark.
LOOKALIKES = dict(zip(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "aeopcyxijsdhqwABEKMHOPCTXIJSABEZHIKMNOPTYXo", strict=True))
LOOKALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
HIDDEN = "­​‌‍⁠﻿"
DIGITS = {w: str(n) for n, w in enumerate("zero one two three four five six seven eight nine".split())}
_SPELLED = "|".join(DIGITS)
_REWRITE = re.compile(
    rf"(?P<at>(?:(?<!\s)\s+)?[\[({{<]\s*at\s*[\])}}>]\s*|(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]+(?:\s+dot\s+|\s*[\[({{<]\s*dot\s*[\])}}>]\s*)[A-Za-z]))"
    rf"|(?P<dot>(?:(?<!\s)\s+)?[\[({{<]\s*dot\s*[\])}}>]\s*|(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9]))"
    rf"|(?P<plus>\bplus\s+(?=(?:{_SPELLED})\b|[0-9]))"
    rf"|(?P<digit>\b(?:{_SPELLED})\b(?:[\s,-]+(?=(?:{_SPELLED})\b))?)"
    rf"|(?P<like>[{re.escape(''.join(LOOKALIKES))}])|(?P<hidden>[{HIDDEN}])", re.IGNORECASE)
_DISGUISE = re.compile(
    rf"[\[({{<]\s*(?:at|dot)\s*[\])}}>]|\sdot\s|\b(?:{_SPELLED})[\s,-]+(?:{_SPELLED})\b|[{re.escape(''.join(LOOKALIKES))}{HIDDEN}]",
    re.IGNORECASE)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(kind, start, end)`` of undisguised personal data, by kind and start.

    Matches are taken from left to right without overlap; a match that fails its
    check (number of digits, Luhn sum, parts over 255) is dropped and not retried.
    """
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        if at >= last and (domain := _DOMAIN.match(text, at)):
            start = at
            while start > last and _LOCAL.match(text[start - 1]):
                start -= 1
            if start < at:
                found.append((0, start, domain.end()))
                last = domain.end()
        at = text.find("@", at + 1)
    if re.search("[0-9]", text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def revealed(text: str) -> tuple[str, list[int], list[int], list[bool]]:
    """The text without disguises, and for each of its characters the source span and whether it was rewritten."""
    out, starts, ends, changed, last = [], [], [], [], 0

    def copied(end: int) -> None:
        out.append(text[last:end])
        starts.extend(range(last, end))
        ends.extend(range(last + 1, end + 1))
        changed.extend([False] * (end - last))

    for m in _REWRITE.finditer(text):
        copied(m.start())
        last = m.end()
        new = {"at": "@", "dot": ".", "plus": "+", "hidden": ""}.get(m.lastgroup)
        if m.lastgroup == "digit":
            new = DIGITS[re.match("[A-Za-z]+", m[0])[0].lower()]
        elif m.lastgroup == "like":
            new = LOOKALIKES.get(m[0], m[0])
        if new:
            out.append(new)
            starts.append(m.start())
            ends.append(m.start() + len(m[0].rstrip(" \t\r\n,-")) if m.lastgroup == "digit" else m.end())
            changed.append(True)
    copied(len(text))
    return "".join(out), starts, ends, changed


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of personal data that only show once disguises are undone and that touch no plain span of their kind."""
    if not _DISGUISE.search(text):
        return []
    clear, starts, ends, changed = revealed(text)
    added = []
    for kind, a, b in plain_spans(clear):
        start, end = starts[a], ends[b - 1]
        if any(changed[a:b]) and not any(k == kind and s < end and start < e for k, s, e in plain):
            added.append((kind, start, end))
    return added


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text if isinstance(text, str) else ""
            plain = plain_spans(text)
            added = disguised_spans(text, plain)
            rows.append((*(sum(k == kind for k, _, _ in plain) for kind in range(4)), len(added),
                         hashlib.sha256(_joined(plain).encode()).hexdigest(), _joined(sorted(plain + added))))
        columns = ["n_email", "n_ip", "n_card", "n_phone", "n_disguised", "base_sha256", "spans"]
        yield pd.DataFrame(rows, columns=columns).assign(doc_id=batch["doc_id"].array)


def personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in ``text``.

    Returns one row per document: ``doc_id``, the number of plain finds of each
    kind, ``n_disguised``, ``base_sha256`` (hash of the plain spans) and ``spans``:
    all finds as ``kind:start:end`` in code points, by kind, then start.  A null
    text is empty.  Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInPandas(
        _scanned, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, n_disguised long, "
        "base_sha256 string, spans string")
