"""Numbers in model replies that none of the group's findings holds.

The prompt tells the model to use only the figures it is given. Numbers are
compared by value: 44.40 is 44.4, but 44 is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.findings import FINDINGS_COLUMNS

# Digits that follow neither a letter nor a digit, with the decimals after them.
_NUMBER = r"(?<![\p{L}0-9])[0-9]++(?:\.[0-9]++)?"


def plain_number(text: Column) -> Column:
    """A number without needless zeros: 120.50 as 120.5, 007 as 7."""
    whole = F.regexp_replace(F.substring_index(text, ".", 1), r"\A0+(?=[0-9])", "")
    decimals = F.when(F.contains(text, F.lit(".")), F.rtrim(F.substring_index(text, ".", -1), F.lit("0"))).otherwise("")
    return F.when(decimals == "", whole).otherwise(F.concat(whole, F.lit("."), decimals))


def numbers_in(text: Column) -> Column:
    """The numbers of a text in order, commas ignored."""
    found = F.regexp_extract_all(F.replace(text, F.lit(","), F.lit("")), F.lit(_NUMBER), F.lit(0))
    return F.transform(found, plain_number)


def group_figures() -> Column:
    """The figures of a findings record as plain numbers, at most a few dozen."""
    peak, inflated, riskiest = F.col("true_peak_month"), F.col("outlier_inflated_month"), F.col("highest_risk_segment")
    amounts = F.concat(
        F.array("cleaned_total_revenue_inr", "raw_total_revenue_inr", "duplicate_reconciliation_delta_inr",
                riskiest["return_rate_pct"], peak["revenue_inr"], inflated["apparent_revenue_inr"],
                inflated["corrected_revenue_inr"], riskiest["city_tier"].cast("double"),
                F.col("outlier_orders_in_month").cast("double")),
        F.coalesce(F.map_values("return_rate_by_payment"), F.array().cast("array<double>")))
    years = F.array(F.left(peak["month"], F.lit(4)), F.left(inflated["month"], F.lit(4)))
    written = F.transform(amounts, lambda x: plain_number(F.abs(x.cast("decimal(38,2)")).cast("string")))
    return F.array_compact(F.concat(written, years))


def invented_figures(findings: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per successful reply and invented number: reply_id, figure, occurrences.

    ``findings`` has columns scope and scope_value before the findings fields;
    replies to a group it lacks are left out.
    """
    groups = findings.select("scope", "scope_value", group_figures().alias("known"))
    quoted = (replies.filter(r"status = 'success'").filter(F.col("narrative").rlike(r"[0-9]"))
              .select("reply_id", "scope", "scope_value", numbers_in(F.col("narrative")).alias("numbers")))
    same = (quoted["scope"] == groups["scope"]) & quoted["scope_value"].eqNullSafe(groups["scope_value"])
    invented = F.filter("numbers", lambda x: ~F.array_contains("known", x))
    return (quoted.join(groups, same).select("reply_id", F.explode(invented).alias("figure"))
            .groupBy("reply_id", "figure").agg(F.count(F.lit(1)).cast("int").alias("occurrences")))


def with_scope(findings: DataFrame, scope: str, key: str) -> DataFrame:
    """Findings per ``key`` in the columns that all scopes share."""
    return findings.select(F.lit(scope).alias("scope"), F.col(key).alias("scope_value"), *FINDINGS_COLUMNS)
