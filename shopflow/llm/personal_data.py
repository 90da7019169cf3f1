"""Finding personal data: patterns propose spans, checksums confirm, nearby words adjust the score.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone numbers are
reported wherever their pattern and checks hold. Account numbers (IBAN, mod-97) and phone
numbers in national form look like many harmless numbers, so they also need a score of
`MIN_SCORE`, which words such as "iban" or "call" close by raise.

Offsets count code points; ends are exclusive. A null or empty text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "national_phone")
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind:string,start:int,end:int,score:float>>"

# How sure a confirmed pattern alone makes us, and what a telling word nearby adds.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.7, "national_phone": 0.3}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.6
CONTEXT = {
    "email": ("mail", "contact", "correo", "kontakt"),
    "ip": ("ip", "address", "host", "server", "adresse"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "telefon", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_phone": ("phone", "call", "tel", "mobile", "telefon", "téléphone", "teléfono"),
}
_CONTEXT = {k: re.compile(r"\b(?:" + "|".join(v) + r")", re.IGNORECASE) for k, v in CONTEXT.items()}

_LOCAL_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only; a later start could not succeed where that failed.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9]{4})")
_NATIONAL = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")
_DIGIT = re.compile(r"[0-9]")

# Characters of an account number by country; for other countries every length is tried.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}
# The rest of an account number by its length: groups of four and what is left over.
_IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]{{4}}){{{(n - 4) // 4}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + r"\b") for n in range(34, 14, -1)}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number's check digits hold: letters as 10 to 35, first four last, remainder 1."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, "@" and dotted domain, found from each "@" so that long words cost nothing."""
    start, at = 0, text.find("@")
    while at >= 0:
        local = _LOCAL_BACKWARDS.match(text[start:at][::-1])
        domain = _DOMAIN.match(text, at) if local else None
        if domain:
            yield at - local.end(), domain.end()
        start = domain.end() if domain else at + 1
        at = text.find("@", start)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers whose check digits hold, each cut to its own length, as words or numbers may follow."""
    done = 0
    for m in _IBAN_START.finditer(text):
        if m.start() < done:
            continue
        own = IBAN_LENGTHS.get(m[0][:2])
        for n in [own] if own else _IBAN_REST:
            rest = _IBAN_REST[n].match(text, m.end())
            if rest and mod97((m[0] + rest[0]).replace(" ", "")):
                done = rest.end()
                yield m.start(), done
                break


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _emails(text))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in _accounts(text))
    for m in _NATIONAL.finditer(text):
        yield "national_phone", *m.span()


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each find, by start, then in the order of `KINDS`."""
    found = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
        score = PRIOR[kind] + CONTEXT_BONUS * bool(_CONTEXT[kind].search(near))
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append((kind, start, end, min(score, 1.0)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str) -> str:
    """The text with each find replaced by its kind, as in `<EMAIL>`; of overlapping finds the first counts."""
    out, done = [], 0
    for kind, start, end, _ in spans(text):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def personal_data(text: Column) -> Column:
    """Array of (kind, start, end, score) for a text column; null texts give an empty array."""

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float32())])
        rows = ([dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in spans(t.as_py() or "")] for t in texts)
        return pa.array(rows, pa.list_(kind))

    return found(text)


def redacted(text: Column) -> Column:
    """A text column with personal data replaced by placeholders; null stays null."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        return pa.array((None if (s := t.as_py()) is None else redact(s) for t in texts), pa.string())

    return replaced(text)
