"""Rule-based quality filtering with a bitmask ledger.

Every rule is evaluated once per text. The ledger keeps the measurements and
one failure bit per rule, so a policy (a named, versioned choice of rules) is
a bit mask, and changing the policy or asking what each rule costs needs no
second look at the texts.

Words are runs of characters other than space and the ASCII controls tab to
carriage return. A null text counts as empty. Equal rows get equal results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import computed_once

SPACES = r"[\x20\x09-\x0D]+"

# Rule name -> bit. Bits are never reused, so stored ledgers stay readable.
RULE_BITS = {
    "few_words": 0,
    "repeated_phrases": 1,
    "symbols": 2,
    "repeated_lines": 3,
    "word_length": 4,
    "capitals": 5,
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")

# A policy never changes once published; a new choice of rules is a new version.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines",
           "word_length", "capitals"),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << RULE_BITS[rule] for rule in POLICIES[policy])


def _rules() -> dict[str, Column]:
    """Failure condition of each rule, over the measurement columns."""
    n_words = F.col("n_words")
    return {
        "few_words": n_words < 50,
        "repeated_phrases": 100 * F.col("n_repeat_words") > 50 * n_words,
        "symbols": 10 * F.col("n_symbols") > n_words,
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "word_length": (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 15 * n_words),
        "capitals": 2 * F.col("n_capitals") > F.col("word_chars"),
    }


def _repeated_windows(windows: Column) -> Column:
    """Ascending start positions of windows whose text occurs twice or more.

    After sorting by text, a repeated window stands next to an equal one.
    """
    ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def starts(rows: Column) -> Column:
        text = lambda i: F.get(rows, i)["w"]
        repeated = F.filter(rows, lambda r, i: (r["w"] == F.coalesce(text(i - 1), F.lit("")))
                            | (r["w"] == F.coalesce(text(i + 1), F.lit(""))))
        return F.array_sort(F.transform(repeated, lambda r: r["i"]))

    # Binding the sorted rows to a lambda variable keeps them from being sorted per element.
    return F.get(F.transform(F.array(ordered), starts), F.lit(0))


def _covered_words(starts: Column, width: int = 3) -> Column:
    """Words covered by windows of ``width`` words at the given ascending starts."""
    zero = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        starts, zero,
        lambda acc, i: F.struct(i.alias("last"),
                                (acc["n"] + F.least(F.lit(width), i - acc["last"])).alias("n")),
        lambda acc: acc["n"])


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, each measurement of the text, and ``failed_rules``.

    Other columns of ``docs`` are left out, so none can clash with a
    measurement. An empty or null text has zero in every measurement.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        *keep, body.alias("_text"),
        F.array_remove(F.split(body, SPACES), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "").alias("_lines"))
    joined = split.select(
        *keep, "_text", "_lines", F.size("_words").alias("_n"),
        F.array_join("_words", "").alias("_letters"),
        F.when(F.size("_words") >= 3, F.transform(
            F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.concat_ws(" ", w, F.get("_words", i + 1), F.get("_words", i + 2))))
        .otherwise(F.array().cast("array<string>")).alias("_windows"))
    count = lambda c: c.cast("long")
    measured = joined.select(
        *keep,
        count(F.col("_n")).alias("n_words"),
        count(F.length("_letters")).alias("word_chars"),
        count(F.length("_letters") - F.length(F.regexp_replace("_letters", r"[#*$%&|<>]", ""))).alias("n_symbols"),
        count(F.size("_lines")).alias("n_lines"),
        count(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        count(F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), 0)
              .otherwise(_covered_words(_repeated_windows(F.col("_windows"))))).alias("n_repeat_words"),
        count(F.length("_letters") - F.length(F.regexp_replace("_letters", r"\p{Lu}+", ""))).alias("n_capitals"))
    bits = [F.when(failed, F.lit(1 << RULE_BITS[rule])).otherwise(F.lit(0))
            for rule, failed in _rules().items()]
    failed = reduce(lambda a, b: a.bitwiseOR(b), bits).alias("failed_rules")
    ledger = measured.select(*keep, *MEASURES, failed)
    return computed_once(ledger, keep, [*MEASURES, "failed_rules"])


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row fails no rule of ``policy``."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame) -> DataFrame:
    """Per policy and rule: documents failing the rule, and those that only it rejects.

    The ledger is first counted per failure mask (at most 2^rules rows), so
    policies and rules multiply a small table, not the corpus.
    """
    masks = ledger.groupBy("failed_rules").agg(F.count("*").alias("docs"))
    entries = F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(policy_mask(p)).alias("mask"),
                                 F.lit(rule).alias("rule"), F.lit(1 << RULE_BITS[rule]).alias("bit"))
                        for p, rules in POLICIES.items() for rule in rules])
    rows = masks.select("failed_rules", "docs", F.inline(entries))
    within = F.col("failed_rules").bitwiseAND(F.col("mask"))
    hit = F.col("failed_rules").bitwiseAND(F.col("bit")) != 0
    return rows.groupBy("policy", "rule", "bit").agg(
        F.coalesce(F.sum(F.when(hit, F.col("docs"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(within == F.col("bit"), F.col("docs"))), F.lit(0)).alias("n_only_this_rule"))
