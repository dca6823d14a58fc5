"""Personal data in texts, by weak supervision.

Strict patterns find addresses, card numbers and phone numbers in their usual
form; those spans always stand. Looser patterns propose further spans, such as
masked e-mail addresses or phone numbers without a country code. Three
labelers vote on each candidate: its form (a regular expression or a check
sum), a gazetteer of known endings and codes, and cue words before it.
Matches of the strict patterns that fail their check, such as a wrong check digit,
show what is not personal data. Expectation-maximisation estimates from the
agreement of the votes over the whole corpus how far to trust each labeler for
each kind, and a logistic classifier trained on the resulting labels decides about
the candidates. One that fails its own check, or that no labeler votes for, is
never accepted.

The corpus enters the estimate as counts per kind and votes, a table of at
most a few dozen rows. Offsets count code points. Null texts count as empty.
Only texts pass through Python, so ids, nulls among them and repeated rows stay as
they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts changes no match and keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms: the candidates on which the labelers vote.
LOOSE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]+"
                        r"(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]+)+", re.I),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?\[\.\] ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+(])(?:00[0-9]{1,3}[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}
CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write to|reach)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|login|from)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|amex|credit|payment|account)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|cell|fax|contact|whatsapp)\b", re.I),
}
CUE_REACH = 40
# Common endings of mail domains, and area codes that are never given to subscribers.
DOMAIN_ENDINGS = frozenset("com org net edu gov info io de fr es uk eu ch at it nl".split())
UNUSED_AREA_CODES = frozenset("000 111 123 211 311 411 511 611 711 811 911 999".split())


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    votes: tuple[int, int, int]  # form, gazetteer, context: 1 for, -1 against, 0 no opinion


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the spans in usual form, by kind and then start."""
    return [match[:3] for match in usual_forms(text) if match[3]]


def usual_forms(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, whether it passes its check) of what has the form of personal data.

    Longer numbers than a card's and others without any likeness are left out.
    """
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append(("email", start, last, True))
        at = text.find("@", max(at + 1, last))
    found += [("ip", *m.span(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
              for m in IP.finditer(text)]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if len(m[0]) <= 37 else ""
        if 16 <= len(digits) <= 19:
            found.append(("card", *m.span(), luhn(digits)))
    found += [("phone", *m.span(), True) for m in PHONE.finditer(text)
              if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _votes(kind: str, text: str, start: int, end: int) -> tuple[int, int, int]:
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    if kind == "email":
        form = 1 if "@" in span or re.search(r"[\[(] ?dot", span, re.I) else 0
        known = 1 if re.split(r"[^A-Za-z]+", span.lower())[-1] in DOMAIN_ENDINGS else -1
    elif kind == "ip":
        parts = re.findall("[0-9]+", span)
        form = 1 if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts) else -1
        known = 1 if len(parts[0]) <= 3 and 1 <= int(parts[0]) <= 223 else -1  # the others are never given to hosts
    elif kind == "card":
        form = 1 if luhn(digits) else -1
        known = 1 if digits[0] in "3456" else -1
    else:
        form = 1 if span[0] in "+(" else 0
        known = -1 if digits[-10:-7] in UNUSED_AREA_CODES else 1
    cue = CUES[kind].search(text, max(0, start - CUE_REACH), start)
    return form, known, 1 if cue else 0


def _touching(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a span overlaps any of ``spans``, in logarithmic time."""
    ordered = sorted(spans)
    starts = [start for start, _ in ordered]
    reach = list(accumulate((end for _, end in ordered), max))

    def touches(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return touches


def candidates(text: str) -> tuple[list[Candidate], list[Candidate], list[Candidate]]:
    """The strict spans, the further ones that touch none of them, and usual forms that fail their check."""
    forms = [(good, Candidate(kind, start, end, _votes(kind, text, start, end)))
             for kind, start, end, good in usual_forms(text)]
    sure = [c for good, c in forms if good]
    taken = [(c.start, c.end) for c in sure]
    more = []
    for kind, pattern in LOOSE.items():
        touches = _touching(taken)
        for m in pattern.finditer(text):
            if not touches(*m.span()):
                more.append(Candidate(kind, *m.span(), _votes(kind, text, *m.span())))
                taken.append(m.span())
    return sure, more, [c for good, c in forms if not good]


_HINT = re.compile(r"[0-9@]|[\[(] ?at ?[\])]", re.I)


def _scan(text: str | None) -> tuple[list[Candidate], list[Candidate], list[Candidate]]:
    return candidates(text) if text and _HINT.search(text) else ([], [], [])


# What is taken for granted about the form, the gazetteer and the context: votes that were right, and wrong.
PRIOR = np.array([[19.0, 0.5], [8.0, 2.0], [7.0, 3.0]])
# All ways to vote; not voting says nothing.
VOTES = np.array(list(product((-1, 0, 1), repeat=3)), dtype=float)


def estimate_reliability(counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right, and how likely each way to vote marks personal data.

    ``counts`` has the candidates of one kind by their votes, in the order of
    ``VOTES``. Expectation-maximisation, started from the prior. A labeler never
    counts against its own votes. Strict spans are far more common than doubtful
    ones, so their share says nothing about the latter and is left out.
    """
    right = PRIOR[:, 0] / PRIOR.sum(axis=1)
    for _ in range(rounds):
        truth = 1 / (1 + np.exp(-VOTES @ np.log(right / (1 - right))))
        agree = counts @ ((VOTES > 0) * truth[:, None] + (VOTES < 0) * (1 - truth[:, None]))
        voted = counts @ (VOTES != 0)
        right = np.clip((agree + PRIOR[:, 0]) / (voted + PRIOR.sum(axis=1)), 0.5, 1 - 1e-6)
    return right, 1 / (1 + np.exp(-VOTES @ np.log(right / (1 - right))))


def train_span_classifier(tally: dict[tuple[str, tuple[int, int, int]], int]) -> np.ndarray:
    """Weights of a logistic classifier per kind, for a constant and the three votes; zeros if there are no counts.

    It learns from all ways to vote, the common ones more, so none is left to chance.
    """
    weights = np.zeros((len(KINDS), 4))
    x = np.column_stack([np.ones(len(VOTES)), VOTES])
    for i, kind in enumerate(KINDS if tally else ()):
        counts = np.array([tally.get((kind, tuple(map(int, votes))), 0) for votes in VOTES], dtype=float)
        _, truth = estimate_reliability(counts)
        share = (counts + 1 + counts.mean()) / (2 * counts.sum() + len(VOTES))
        for _ in range(2000):
            weights[i] -= 2.0 * (x.T @ (share * (1 / (1 + np.exp(-x @ weights[i])) - truth)) + 1e-4 * weights[i])
    return weights


def accepts(candidate: Candidate, weights: np.ndarray) -> bool:
    """Whether a candidate is personal data by the trained classifier."""
    own = weights[KINDS.index(candidate.kind)]
    return candidate.votes[0] >= 0 and max(candidate.votes) > 0 and own[0] + own[1:] @ candidate.votes > 0


def learn(docs: DataFrame) -> np.ndarray:
    """Train the span classifier on the candidates of every text."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update((c.kind, *c.votes) for found in _scan(text) for c in found)
        yield pd.DataFrame([(*key, n) for key, n in seen.items()],
                           columns=["kind", "form", "known", "cue", "n"])

    rows = (docs.select("text").mapInPandas(tally, "kind string, form int, known int, cue int, n long")
            .groupBy("kind", "form", "known", "cue").agg(F.sum("n").alias("n")).collect())
    return train_span_classifier({(r["kind"], (r["form"], r["known"], r["cue"])): r["n"] for r in rows})


def _finder(weights: np.ndarray) -> Callable[[str | None], tuple[list, list]]:
    """A function from a text to its strict spans and all its spans."""

    def find(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
        sure, more, _ = _scan(text)
        strict = [c[:3] for c in sure]
        added = [c[:3] for c in more if accepts(c, weights)]
        return strict, sorted(strict + added, key=lambda s: (KINDS.index(s[0]), s[1]))

    return find


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_spans(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """One row per document: doc_id, ``strict`` spans and all ``spans``."""
    find = _finder(weights)
    spans = "array<struct<kind:string,start:int,end:int>>"

    @F.arrow_udf(f"strict {spans}, spans {spans}")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [find(text.as_py()) for text in batch]
            as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
            yield pa.StructArray.from_arrays(
                [pa.array([as_rows(pair[i]) for pair in found], SPANS) for i in (0, 1)], ["strict", "spans"])

    return docs.select("doc_id", run("text").alias("found")).select("doc_id", "found.strict", "found.spans")


def redact(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in [EMAIL]."""
    find = _finder(weights)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_masked(text, find(text)[1]) for text in texts], dtype=object)

    return docs.withColumn("text", run("text"))


def _masked(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    if not spans:
        return text
    parts, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= last:
            parts += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join(parts) + text[last:]
