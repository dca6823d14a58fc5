"""Secrets in texts, with multipart credentials linked by position.

Some finds are secrets by their form alone: values assigned to a password or
token, cloud access keys, long hexadecimal strings. Weaker ones (a bare random
string, a client id, a service address) are common in harmless text and are
reported only where the parts that complete a credential stand nearby in the
same text.

Offsets count code points. Null texts count as empty. Every text is searched
once; what follows works on the positions found.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

IDENTIFIER, SECRET, ENDPOINT = 1, 2, 4


class Pattern(NamedTuple):
    regex: str
    role: int
    needs: int = 0  # roles that must be nearby; 0 for a find that stands alone
    value_group: int = 0
    least: int = 0  # shortest value, in characters


PATTERNS = {
    "assign": Pattern(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      SECRET, value_group=2, least=12),
    "access": Pattern(r"AKIA[A-Z0-9]{14,}", IDENTIFIER),
    "hex": Pattern(r"(?<![0-9a-f])[0-9a-f]{16,}", SECRET),
    "bare_secret": Pattern(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
                           r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", SECRET, needs=IDENTIFIER),
    "client_id": Pattern(r"""(?i:client_?id|access_?key_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_-]{8,}""",
                         IDENTIFIER, needs=SECRET),
    "endpoint": Pattern(r"""(?:https?|s3|jdbc:[a-z]+|postgres|postgresql|mysql|redis|mongodb|amqp)://[^\s"'<>]+""",
                        ENDPOINT, needs=IDENTIFIER | SECRET),
}
KINDS = tuple(PATTERNS)
# Parts of one credential stand at most this many characters apart.
SCOPE = 300


def _finds(text: Column, pattern: Pattern) -> Column:
    """Of each match: the characters since the last one, its length, and whether it counts."""
    regex = F.lit(pattern.regex)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(pattern.value_group))
    between = F.split(text, pattern.regex, -1)
    finds = F.zip_with(
        found, F.zip_with(F.slice(between, 1, F.size(found)), values,
                          lambda b, v: F.struct(F.length(b).alias("gap"),
                                                (F.length(v) >= pattern.least).alias("good"))),
        lambda m, x: F.struct(x["gap"].alias("gap"), F.length(m).alias("length"), x["good"].alias("good")))
    return F.when(text.rlike(pattern.regex), finds)


def _positions(rows: DataFrame) -> DataFrame:
    """row, kind (its number), start and end of each find that counts."""
    kinds = F.array(*[F.struct(F.lit(i).alias("kind"), F.col(k).alias("finds")) for i, k in enumerate(KINDS)])
    each = (rows.filter(F.coalesce(*KINDS).isNotNull()).select("row", F.inline(kinds))
            .select("row", "kind", F.posexplode("finds").alias("at", "find")))
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    return (each.withColumn("end", F.sum(F.col("find.gap") + F.col("find.length")).over(so_far))
            .filter("find.good")
            .select("row", "kind", (F.col("end") - F.col("find.length")).alias("start"), "end"))


def _by_kind(value) -> Column:
    """A value of the pattern of each row's ``kind``."""
    return F.get(F.array(*[F.lit(value(p)) for p in PATTERNS.values()]), F.col("kind"))


def link_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak spans that have all complementary parts within ``scope`` characters.

    An interval join: spans fall into bins as wide as the scope, and each weak
    span looks into its own bin and the two beside it, so a long text with
    many finds is compared only with its surroundings.
    """
    parts = spans.select("row", "kind", "start", "end", _by_kind(lambda p: p.role).alias("role"),
                         _by_kind(lambda p: p.needs).alias("needs"))
    bin_of = lambda c: F.floor(F.col(c) / scope)
    weak = (parts.filter("needs > 0")
            .withColumn("bin", F.explode(F.sequence(bin_of("start") - 1, bin_of("end") + 1))))
    near = parts.select("row", F.col("kind").alias("other_kind"), F.col("start").alias("other_start"),
                        F.col("end").alias("other_end"), F.col("role").alias("other_role"),
                        F.explode(F.sequence(bin_of("start"), bin_of("end"))).alias("bin"))
    apart = F.greatest(F.col("other_start") - F.col("end"), F.col("start") - F.col("other_end"))
    return (weak.join(near, ["row", "bin"])
            # Parts that overlap are one string seen twice, not two parts.
            .filter(apart.between(0, scope))
            .groupBy("row", "kind", "start", "end", "needs").agg(F.bit_or("other_role").alias("roles"))
            .filter(F.col("roles").bitwiseAND(F.col("needs")) == F.col("needs"))
            .select("row", "kind", "start", "end"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``strict`` spans and all ``spans``.

    Spans are structs of start, kind (its number in ``KINDS``) and end, in
    that order. Weak spans that overlap a strict one are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                   *[_finds(text, p).alias(k) for k, p in PATTERNS.items()]),
                       name="secret-finds")
    spans = materialize(_positions(rows), name="secret-spans")
    strict = spans.filter(_by_kind(lambda p: p.needs) == 0)
    entry = F.struct("start", "kind", "end")
    per_row = (strict.withColumn("weak", F.lit(False)).union(link_parts(spans).withColumn("weak", F.lit(True)))
               .groupBy("row").agg(F.array_sort(F.collect_list(F.when(~F.col("weak"), entry))).alias("strict"),
                                   F.collect_list(F.when(F.col("weak"), entry)).alias("linked")))
    free = F.filter("linked", lambda w: ~F.exists(
        "strict", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    per_row = per_row.select("row", "strict", F.array_sort(F.concat("strict", free)).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return rows.select("doc_id", "row").join(per_row, "row", "left").select(
        "doc_id", F.coalesce("strict", none).alias("strict"), F.coalesce("spans", none).alias("spans"))


def span_list(spans: str) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
