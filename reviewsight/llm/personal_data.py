"""Personal data in texts: proposed by patterns, confirmed by checksums, weighed by context.

A pattern proposes a span, a validator for its kind confirms or drops it, and
words close by raise the score of kinds that digits alone do not settle.
E-mail and IP addresses, payment cards and international phone numbers count
wherever they pass their validator; the other kinds need ``MIN_SCORE``.
Offsets are code points, ends are exclusive.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsight.llm.texts import text_function, touching

#: Kinds that are kept by their validator alone, in the order in which spans at one place are listed.
CERTAIN = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN, "iban", "id_number", "local_phone")
SPANS = "array<struct<kind string, start int, end int, score double>>"

MIN_SCORE = 0.6
CONTEXT_CHARS = 60

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind keeps long runs of digits from being tried again at each digit.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?=\x20?[A-Z0-9])")
ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")
DIGITS = re.compile(r"[0-9]")

#: Length of an international bank account number (IBAN) by country.
IBAN_LENGTHS = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18"
    " FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20"
    " LU20 LV21 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19"
    " SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
)
#: The part of an account number after country and check digits, by country.
ACCOUNT = {
    country[:2]: re.compile(rf"(?:\x20?[A-Z0-9]){{{int(country[2:]) - 4}}}(?![A-Za-z0-9])") for country in IBAN_LENGTHS.split()
}

#: Words near a span that speak for its kind.
CONTEXT = {
    "iban": re.compile(r"\b(?:iban|account|konto|compte|cuenta|bank)\b", re.I),
    "id_number": re.compile(r"\b(?:ssn|social security|tax id|passport|identity)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|mobile|call|fax)\b", re.I),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is right by the Luhn checksum."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number without spaces leaves 1 when divided by 97."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def accounts(text: str) -> list[tuple[int, int]]:
    """Account numbers of the length their country uses, with the right check digits."""
    found = []
    for head in IBAN.finditer(text):
        account = ACCOUNT[head[1]].match(text, head.end()) if head[1] in ACCOUNT else None
        if account and mod_97((head[0] + account[0]).replace(" ", "")):
            found.append((head.start(), account.end()))
    return found


def emails(text: str) -> list[tuple[int, int]]:
    """E-mail addresses, found from each ``@`` outwards so that long runs without one cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def card(match: str) -> bool:
    digits = "".join(DIGITS.findall(match))
    return 12 <= len(digits) <= 19 and luhn(digits)


def near(text: str, start: int, end: int, kind: str) -> bool:
    """Whether a context word of ``kind`` stands within ``CONTEXT_CHARS`` of the span."""
    return bool(CONTEXT[kind].search(text[max(0, start - CONTEXT_CHARS) : end + CONTEXT_CHARS]))


def find_personal_data(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of each span, by start and then by kind; none for null."""
    if not text:
        return []
    found = [("email", a, b, 1.0) for a, b in emails(text)]
    if DIGITS.search(text):
        for m in IP.finditer(text):
            if all(len(n) <= 3 and int(n or 0) <= 255 for n in (part.lstrip("0") for part in m.groups())):
                found.append(("ip", *m.span(), 1.0))
        found += [("card", *m.span(), 1.0) for m in CARD.finditer(text) if card(m[0])]
        found += [
            ("phone", *m.span(), 1.0)
            for m in PHONE.finditer(text)
            if 9 <= len(DIGITS.findall(m[0])) <= 15
        ]
        proposed = [("iban", 0.7, span) for span in accounts(text)]
        proposed += [("id_number", 0.3, m.span()) for m in ID_NUMBER.finditer(text)]
        proposed += [("local_phone", 0.3, m.span()) for m in LOCAL_PHONE.finditer(text)]
        taken = touching((a, b) for _, a, b, _ in found)
        for kind, score, span in proposed:
            score += 0.3 * near(text, *span, kind)
            if score >= MIN_SCORE and not taken(*span):
                found.append((kind, *span, score))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end, _ in find_personal_data(text):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return text if not parts else "".join(parts) + text[done:]


def personal_data(text: Column) -> Column:
    """An array of the personal data in each text; empty for null and empty texts."""
    return text_function(lambda: find_personal_data, SPANS)(text)


def redact_documents(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; a column ``length`` follows the new text."""
    redacted = docs.withColumn(text, text_function(lambda: redact, "string")(F.col(text)))
    if length in docs.columns:
        kind = docs.schema[length].dataType
        redacted = redacted.withColumn(length, F.length(text).cast(kind))
    return redacted
