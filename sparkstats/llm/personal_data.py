"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
CONTEXT_CHARACTERS = 40
LEAST_SCORE = 0.5

#: kinds that count wherever their check holds
MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: kinds that need a checksum or a word nearby: pattern, and words that speak for it
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", re.ASCII)
#: characters of an account number by country
ACCOUNT_LENGTHS = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
SOCIAL = re.compile(r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b", re.ASCII)
LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![\w-])", re.ASCII)
CONTEXT = {
    "iban": re.compile(r"(?i)\b(iban|account|bank|konto|compte|cuenta)"),
    "ssn": re.compile(r"(?i)\b(ssn|social security|taxpayer)"),
    "local_phone": re.compile(r"(?i)\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono)"),
}
_DIGIT = re.compile("[0-9]")


def digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(number)))
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _account_end(text: str, start: int, end: int) -> int | None:
    """Where the account number at ``start`` ends, as the pattern also takes in capital words and numbers after it.

    The country's length comes first.  Otherwise the whole match counts, and
    for countries without a known length any word end, the longest first.
    """
    ends = [end, *(k for k in range(end - 1, start, -1) if text[k] == " ")]
    size = ACCOUNT_LENGTHS.get(text[start:start + 2])
    if size:
        ends = [e for e in ends if len(text[start:e].replace(" ", "")) == size] + [end]
    return next((e for e in ends if mod97(text[start:e])), None)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every account number; the search goes on right after it, or inside a match that holds none."""
    m = ACCOUNT.search(text)
    while m:
        end = _account_end(text, *m.span())
        if end:
            yield m.start(), end
        m = ACCOUNT.search(text, end or m.start() + 1)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every address: from each @ the name before it, back to the last address at most, and the host after it."""
    last = 0
    for m in MAIL_HOST.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in MAILBOX_CHARACTERS:
            start -= 1
        if start < m.start():
            yield start, m.end()
            last = m.end()


def _known(text: str) -> Iterator[tuple]:
    if "@" in text:
        yield from ((start, 0, end, "email", 1.0) for start, end in _emails(text))
    if _DIGIT.search(text):
        yield from ((m.start(), 1, m.end(), "ip", 1.0) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")))
        yield from ((m.start(), 2, m.end(), "card", 1.0) for m in CARD.finditer(text) if 12 <= len(d := digits(m[0])) <= 19 and luhn(d))
        yield from ((m.start(), 3, m.end(), "phone", 1.0) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15)


def _scored(text: str) -> Iterator[tuple]:
    places = lambda pattern: (m.span() for m in pattern.finditer(text))
    for rank, kind, spans, alone in ((4, "iban", _accounts(text), 0.6), (5, "ssn", places(SOCIAL), 0.3), (6, "local_phone", places(LOCAL_PHONE), 0.3)):
        for start, end in spans:
            near = text[max(0, start - CONTEXT_CHARACTERS):start] + " " + text[end:end + CONTEXT_CHARACTERS]
            score = alone + 0.3 * bool(CONTEXT[kind].search(near))
            if score >= LEAST_SCORE:
                yield start, rank, end, kind, score


def spans_of(text: str) -> list[tuple]:
    """(start, rank, end, kind, score) by start and rank; scored kinds only where no other span lies."""
    found = sorted(_known(text))
    if _DIGIT.search(text):
        starts, reach = [x[0] for x in found], [0, *accumulate((x[2] for x in found), max)]
        # Of the spans that begin before x ends, none may reach beyond its start.
        found += [x for x in _scored(text) if reach[bisect_left(starts, x[2])] <= x[0]]
    return sorted(found)


def find_personal_data(text: Column) -> Column:
    """Spans in each text, in code points with the end exclusive; none for null and empty texts.

    Kinds email, ip, card and phone have rank 0 to 3 and score 1.
    """
    names = ("start", "rank", "end", "kind", "score")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, s)) for s in spans_of(t.as_py() or "")] for t in texts], kind)

    return F.arrow_udf(find, SPANS)(text)


def redact(text: Column) -> Column:
    """The text with a label such as [email] in place of each span; overlapping spans get the first one's label."""
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([None if not t.is_valid else _redacted(t.as_py()) for t in texts], pa.string())

    return F.arrow_udf(replace, "string")(text)


def _redacted(text: str) -> str:
    parts, at = [], 0
    for start, _, end, kind, _ in spans_of(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
