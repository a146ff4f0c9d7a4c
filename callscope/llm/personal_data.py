"""Find personal data and secrets in texts.

Regular expressions propose spans, checks such as Luhn and modulo 97 confirm
them, and words nearby raise or lower their score.  Plain spans (mail and IP
addresses, payment cards, international phone numbers) are always reported.
Weaker ones need the score: bank accounts, cards inside longer runs of digits,
national phone numbers and secrets.

Every search is linear in the text: no expression starts again inside a run of
characters that it has already read in vain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spans of the same place are listed in this order.
KINDS = ("email", "ip", "card", "phone", "iban", "secret")
#: Weaker spans are reported from this score on.
LEAST_SCORE = 0.5
#: Words within so many characters before or behind a span count as nearby.
NEARBY = 40
#: What one nearby word adds to a score, or takes from it.
WORD_WEIGHT = 0.3

#: Words that speak for a kind.
SUPPORT = {
    "email": {"contact", "correo", "email", "mail"},
    "ip": {"address", "adresse", "dirección", "host", "ip", "server"},
    "card": {"card", "carte", "credit", "karte", "mastercard", "pay", "payment", "tarjeta", "visa"},
    "phone": {"call", "fax", "mobile", "móvil", "phone", "tel", "telefon", "telephone", "teléfono", "téléphone"},
    "iban": {"account", "bank", "compte", "cuenta", "iban", "konto"},
    "secret": {"apikey", "bearer", "clave", "key", "passwort", "password", "secret", "token"},
}
#: Words that speak against a kind.
DOUBT = {
    "email": set(),
    "ip": {"chapter", "release", "section", "version"},
    "card": {"invoice", "isbn", "order", "tracking"},
    "phone": {"invoice", "isbn", "order", "tracking"},
    "iban": set(),
    "secret": {"checksum", "commit", "digest", "sha"},
}
#: Scores without any nearby word.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "secret": 0.3}
#: A phone number without its country code could be any number.
NATIONAL_PHONE_SCORE = 0.2

#: Characters of an international bank account number, by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15,
    "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19,
    "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}

MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_INSIDE = re.compile(r"(?<![0-9])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{12,19})(?![0-9])")
NATIONAL_PHONE = re.compile(r"(?<![0-9+])\(?0[0-9]{1,4}\)?(?:[ ./-]?[0-9]){5,10}(?![0-9])")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,28}")
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}+")
WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A place in a text, in code points; ``plain`` spans are reported whatever their score."""

    start: int
    kind: int
    end: int
    score: float
    plain: bool


def passes_luhn(digits: str) -> bool:
    """The last digit of a card number checks the others: every second one counts twice."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(map(int, "".join(str(2 * int(d)) for d in digits[-2::-2])))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """An account number, its first four characters moved to the end and letters as 10 to 35, is 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from their "@": the name before it is cut from the rest in one step."""
    free = 0
    at = text.find("@")
    while at >= 0:
        host = MAIL_HOST.match(text, at)
        if host:
            before = text[free:at]
            start = free + len(before.rstrip(MAIL_NAME))
            if start < at:
                yield start, host.end()
                free = host.end()
        free = max(free, at + 1)
        at = text.find("@", at + 1)


def plain_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every span that needs no context."""
    for start, end in mail_addresses(text):
        yield "email", start, end
    for m in ADDRESS.finditer(text):
        first = text[m.start():m.start(1) - 1]
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in (first, *m.groups())):
            yield "ip", m.start(), m.end()
    for m in DIGITS.finditer(text):
        if is_card(m.group()):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 9 <= sum(map(m.group().count, "0123456789")) <= 15:
            yield "phone", m.start(), m.end()


def weaker_spans(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Kind, start, end and start score of spans that count only with a high enough score."""
    for m in CARD_INSIDE.finditer(text):
        if is_card(m.group()):
            yield "card", m.start(), m.end(), START_SCORE["card"]
    for m in NATIONAL_PHONE.finditer(text):
        yield "phone", m.start(), m.end(), NATIONAL_PHONE_SCORE
    for m in ACCOUNT.finditer(text):
        length, end = IBAN_LENGTHS.get(m.group()[:2], 0), m.start()
        account = m.group().replace(" ", "")[:length]
        if length and len(account) == length:
            for _ in account:  # the end of the last character that belongs to the number
                end += 1 + (text[end] == " ")
            if not text[end:end + 1].isalnum() and passes_mod_97(account):
                yield "iban", m.start(), end, START_SCORE["iban"]
    for m in SECRET.finditer(text):
        yield "secret", m.start(), m.end(), START_SCORE["secret"]


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text by start and kind; a weaker span never overlaps another span."""
    if not text:
        return []

    def scored(kind: str, start: int, end: int, score: float) -> float:
        around = text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY]
        words = set(WORD.findall(around.lower()))
        score += WORD_WEIGHT * (bool(words & SUPPORT[kind]) - bool(words & DOUBT[kind]))
        return round(min(max(score, 0.0), 1.0), 2)

    found = sorted(Span(start, KINDS.index(kind), end, scored(kind, start, end, START_SCORE[kind]), True)
                   for kind, start, end in plain_spans(text))
    weaker = sorted(Span(start, KINDS.index(kind), end, scored(kind, start, end, score), False)
                    for kind, start, end, score in weaker_spans(text))
    kept, place, free = [], 0, 0
    for span in weaker:
        while place < len(found) and found[place].start < span.end:
            free = max(free, found[place].end)
            place += 1
        if span.start >= free and span.score >= LEAST_SCORE:
            kept.append(span)
            free = span.end
    return sorted(found + kept)


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "spans") -> DataFrame:
    """Add the personal data of every text as ``out_col``, an array of structs.

    Each struct has ``kind``, ``start`` and ``end`` (code points, end
    exclusive), ``score`` from 0 to 1 and ``plain``; they follow start, then
    the order of ``KINDS``.  Null and empty texts have none.  Rows are judged
    one by one, so repeated rows give repeated results.  All other columns
    stay; one that is already called ``out_col`` is replaced.
    """
    @F.arrow_udf("array<struct<kind string, start int, end int, score double, plain boolean>>")
    def spans(column: pa.Array) -> pa.Array:
        found = [find_spans(text.as_py()) for text in column]
        flat = [span for row in found for span in row]
        bounds = np.concatenate(([0], np.cumsum([len(row) for row in found]))).astype(np.int32)
        fields = {
            "kind": pa.array([KINDS[s.kind] for s in flat], pa.string()),
            "start": pa.array([s.start for s in flat], pa.int32()),
            "end": pa.array([s.end for s in flat], pa.int32()),
            "score": pa.array([s.score for s in flat], pa.float64()),
            "plain": pa.array([s.plain for s in flat], pa.bool_()),
        }
        return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    spans = spans.asNondeterministic()  # else Spark repeats the search for every column made from it
    return docs.withColumn(out_col, spans(F.col(text_col)))


def mask_spans(text: str | None, spans: list) -> str | None:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first decides."""
    if not spans:
        return text
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def mask_personal_data(found: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Replace the texts of a result of ``find_personal_data`` by masked ones."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([mask_spans(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], pa.string())

    return found.withColumn(text_col, masked(F.col(text_col), F.col(spans_col)))


def span_digests(found: DataFrame, spans_col: str = "spans") -> DataFrame:
    """Counts of the plain spans of each document, their hash, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter(spans_col, lambda s: s.plain)
    counts = [count(kind) for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col(spans_col)).alias("spans"))
