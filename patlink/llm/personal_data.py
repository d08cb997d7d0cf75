"""Personal data in texts: fixed patterns, and further spans that weakly supervised labelers agree on.

Addresses, network addresses, card and phone numbers of fixed shape are always reported.  Other candidates (secrets
in assignments, card and phone numbers written otherwise, people's names) get a vote from each of several labelers:
shape, checksum, nearby cue words, surroundings, and a gazetteer of given names, card issuers and the like.  Expectation-maximisation over the vote patterns of the whole corpus estimates how
reliable each labeler is, and a logistic regression trained on the resulting beliefs decides which candidates stay.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.llm.batches import add_columns

KINDS = ("email", "ip", "card", "phone", "secret", "name")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT = re.compile(r"[0-9@]")
LOOSE_PHONE = re.compile(r"(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
SECRET = re.compile(r"[=:]\s{0,3}[\"']?([A-Za-z0-9_/+-]{16,})")
# Words that announce each kind, in the languages of the corpus.
CUES = {
    "email": re.compile(r"mail|contact|correo|kontakt", re.I),
    "ip": re.compile(r"\bip\b|server|host|address|adresse", re.I),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|tel\b|call|fax|mobile|telefon|téléphone", re.I),
    "secret": re.compile(r"token|secret|passw|key|credential|schlüssel|contraseña", re.I),
    "name": re.compile(r"\b(?:mrs?|ms|dr|prof|dear|name|author|by|herr|frau|liebe[r]?|autor|monsieur|madame|mme|cher|chère|"
                       r"señora?|sra?|don|doña|nombre|nom)\b", re.I),
}

# The gazetteer.  Common given names in the languages of the corpus:
GIVEN_NAMES = """
Alexander Alice Amanda Andrea Andrew Anna Anthony Antoine Antonio Barbara Benjamin Birgit Brian Camille Carlos Carmen
Catherine Charles Charlotte Christine Christopher Claire Claudia Cristina Daniel David Diego Dorothy Edward Elena
Elizabeth Emily Emma Fernando Francisco François Franz Friedrich Gabriele George Gérard Hannah Hans Heike Heinrich Helen
Henry Isabelle Jack Jacques James Javier Jean Jennifer Jessica Joachim Johannes John Jorge Joseph José Juan Julia Julie
Jürgen Karen Karl Katharina Kevin Klaus Laura Linda Lisa Louis Lucía Luis Manuel Manfred Marco Margaret Maria María Marie
Mark Markus Martin Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivier Pablo Patricia Paul Pedro Peter
Petra Philippe Pierre Rafael Rebecca Renate Richard Robert Ruth Sabine Sandra Sarah Sofía Sophie Stefan Steven Susan Sylvie
Teresa Thomas Ursula Véronique Werner William Wolfgang
""".split()
# Words after a given name that make it the name of a place, a firm or a work:
NOT_PEOPLE = set("""
Academy Avenue Bay Bridge Brothers Castle Church City College Company Corporation County Foundation Group Hall Hospital Inc
Institute Island Lake Library Ltd Museum Park Prize Road School Square Station Street University Allee Brücke Kirche Platz
Schule Stiftung Straße Universität Calle Plaza Universidad Rue Université
""".split())
# First digits of card numbers by issuer, first characters of keys by service, and public mail services:
CARD_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|35|6011|65")
KEY_STARTS = ("AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-")
MAIL_SERVICES = ("gmail.com", "gmx.de", "hotmail.com", "icloud.com", "orange.fr", "outlook.com", "web.de", "yahoo.com")
CAPITAL = "A-ZÀ-ÖØ-ÞŒ"
NAME = re.compile(rf"(?:{'|'.join(sorted(GIVEN_NAMES, key=len, reverse=True))})(?:[ -][{CAPITAL}]\.)?"
                  rf"(?: (?:de|del|der|di|du|la|van|von)){{0,2}}(?: [{CAPITAL}][^\W\d_]+(?:[-'’][{CAPITAL}][^\W\d_]+)?){{1,2}}")

YES, NO, SILENT = 1, 2, 0
LABELERS = 5


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from their @ signs, so long texts stay cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of fixed shape as (start, kind, end)."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def listed_vote(part: str, kind: int) -> int:
    """What the gazetteer says of a span."""
    if kind == 0:
        return YES if part.lower().endswith(MAIL_SERVICES) else SILENT
    if kind == 2:
        return SILENT if CARD_ISSUERS.match(part) else NO  # many other numbers begin like a card's, too
    if kind == 4:
        return YES if part.startswith(KEY_STARTS) else SILENT
    return YES if kind == 5 else SILENT  # names are candidates only with a listed given name


def worth_a_look(text: str) -> bool:
    """Whether a text can hold personal data at all."""
    return bool(DIGIT.search(text) or NAME.search(text))


def votes(text: str, start: int, kind: int, end: int) -> tuple[int, ...]:
    """What each labeler says of a span.

    In turn: its shape, its checksum or mixture, cue words before it, its surroundings, the gazetteer.
    """
    part = text[start:end]
    digits = digits_of(part)
    if kind == 2:
        shape = YES if len(digits) in (15, 16) else NO
        check = YES if luhn(digits) else NO
    elif kind == 3:
        shape = YES if 9 <= len(digits) <= 13 else NO
        check = YES if "(" in part or "+" in part else SILENT
    elif kind == 4:
        shape = YES if len(part) >= 20 else SILENT
        check = YES if digits and len(digits) < len(part) and len(set(part)) >= 10 else NO
    elif kind == 5:
        words = part.split()
        shape, check = YES if len(words) <= 4 else SILENT, YES if len(set(words)) == len(words) else NO
    else:
        shape, check = YES, YES  # the pattern itself has checked these
    cue = YES if CUES[KINDS[kind]].search(text, max(0, start - 40), start) else SILENT
    around = text[max(0, start - 1):start] + text[end:end + 1]
    return shape, check, cue, NO if any(c.isalnum() or c in "$€£_" for c in around) else YES, listed_vote(part, kind)


def candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further spans worth a vote; none overlaps a fixed one or another."""
    more = []
    if "=" in text or ":" in text:
        more += [(m.start(1), 4, m.end(1)) for m in SECRET.finditer(text)]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits_of(m[0])) <= 19:
            more.append((m.start(), 2, m.end()))
    more += [(m.start(), 3, m.end()) for m in LOOSE_PHONE.finditer(text)]
    more += [(m.start(), 5, m.end()) for m in NAME.finditer(text) if NOT_PEOPLE.isdisjoint(m[0].split())]
    kept, starts = [], [start for start, _, _ in base]
    reach = [0, *accumulate((end for _, _, end in base), max)]  # where the first spans end, for each number of them
    for span in sorted(more, key=lambda s: (s[0], -s[2])):
        if reach[bisect_left(starts, span[2])] <= span[0] and (not kept or kept[-1][2] <= span[0]):
            kept.append(span)
    return kept


def vote_counts(docs: DataFrame, text: str = "text") -> dict[tuple[int, ...], int]:
    """How often each kind and pattern of votes occurs in the corpus: at most a few hundred patterns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value and worth_a_look(value):
                    base = base_spans(value)
                    counts.update((kind, *votes(value, start, kind, end))
                                  for start, kind, end in base + candidates(value, base))
        rows = sorted(counts.items())
        yield pa.RecordBatch.from_arrays([pa.array([list(k) for k, _ in rows], pa.list_(pa.int32())),
                                          pa.array([n for _, n in rows], pa.int64())], names=["pattern", "n"])

    rows = (docs.select(F.col(text).alias("text")).mapInArrow(run, "pattern array<int>, n long")
            .groupBy("pattern").agg(F.sum("n").alias("n")).collect())
    return {tuple(row["pattern"]): row["n"] for row in sorted(rows)}


def beliefs(counts: dict[tuple[int, ...], int], rounds: int = 50) -> np.ndarray:
    """Per pattern, how likely the span is personal data: expectation-maximisation over the labelers' reliability."""
    said = np.array([pattern[1:] for pattern in counts])
    weight = np.array(list(counts.values()), float)
    belief = np.clip(0.5 + 0.2 * ((said == YES).sum(axis=1) - 2 * (said == NO).sum(axis=1)), 0.05, 0.95)
    for _ in range(rounds):
        share = np.clip((belief * weight).sum() / weight.sum(), 0.01, 0.99)
        true, false = np.full(len(said), np.log(share)), np.full(len(said), np.log(1 - share))
        for j in range(said.shape[1]):
            for vote in (SILENT, YES, NO):
                here = said[:, j] == vote
                true[here] += np.log(((belief * weight)[here].sum() + 1) / ((belief * weight).sum() + 3))
                false[here] += np.log((((1 - belief) * weight)[here].sum() + 1) / (((1 - belief) * weight).sum() + 3))
        belief = 1 / (1 + np.exp(np.clip(false - true, -50, 50)))
    return belief


def features(patterns: list[tuple[int, ...]]) -> np.ndarray:
    """One indicator per kind, per labeler and vote, and a constant."""
    rows = np.array(patterns)
    return np.concatenate([rows[:, :1] == np.arange(len(KINDS)), np.ones((len(rows), 1), bool),
                           *(rows[:, j + 1:j + 2] == np.array([YES, NO]) for j in range(LABELERS))], axis=1).astype(float)


def train(docs: DataFrame, text: str = "text") -> tuple[float, ...]:
    """Weights of the span classifier, learned from the whole corpus without labels; empty without candidates."""
    counts = vote_counts(docs, text)
    if not counts:
        return ()
    x, y = features(list(counts)), beliefs(counts)
    size = np.sqrt(np.array(list(counts.values()), float))
    size /= size.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(3000):
        weights -= 2.0 * (x.T @ (size * (1 / (1 + np.exp(-x @ weights)) - y)) + 1e-4 * weights)
    return tuple(weights.tolist())


def all_spans(text: str, weights: tuple[float, ...]) -> tuple[list, list]:
    """The fixed spans, and these with the further ones that the classifier takes for personal data."""
    if not worth_a_look(text):
        return [], []
    base = base_spans(text)
    more = candidates(text, base) if weights else []
    if more:
        score = features([(kind, *votes(text, start, kind, end)) for start, kind, end in more]) @ np.array(weights)
        more = [span for span, s in zip(more, score) if s > 0]
    return base, sorted(base + more)


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, weights: tuple[float, ...], text: str = "text") -> DataFrame:
    """``docs`` with the personal data of each whole text; a null text counts as empty.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` count the spans of fixed shape and ``base_sha256`` is a digest of
    their list.  ``spans`` lists all spans as kind:start:end in code points, by start and then kind.
    """
    def compute(texts: list) -> dict:
        found = [all_spans(x or "", weights) for x in texts]
        made = {f"n_{name}": [sum(s[1] == k for s in base) for base, _ in found] for k, name in enumerate(KINDS[:4])}
        return made | {"base_sha256": [hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in found],
                       "spans": [listed(spans) for _, spans in found]}

    return add_columns(docs, text, "n_email long, n_ip long, n_card long, n_phone long, "
                                   "base_sha256 string, spans string", compute)


def redact(docs: DataFrame, weights: tuple[float, ...], text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; null texts stay null."""
    def clean(value: str | None) -> str | None:
        parts, free = [], 0
        for start, kind, end in all_spans(value or "", weights)[1]:
            if end > free:  # a card number may stand inside a phone number
                parts += [value[free:start], f"[{KINDS[kind].upper()}]"] if start >= free else []
                free = end
        return value if not parts else "".join(parts) + value[free:]

    made = add_columns(docs, text, "redacted_text string", lambda texts: {"redacted_text": [clean(x) for x in texts]})
    return made.withColumn(text, F.col("redacted_text")).select(docs.columns)
