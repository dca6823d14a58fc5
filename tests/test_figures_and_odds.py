"""Adjusted return odds on a table worked out by hand, and invented figures in made-up replies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators.stratified import adjusted_return_odds
from orderlens.plans import invented_figures
from orderlens.plans.findings import FINDINGS_SCHEMA

COUNTS = "city_tier int, category string, discount_pct int, order_month string, payment_method string, returned long, kept long"


def test_crude_and_adjusted_odds_disagree(spark):
    """Cash on delivery returns less often in each category, but is mostly used for the one that is often returned."""
    rows = [(1, "Soap", 0, "2025-01", "COD", 1, 19), (1, "Soap", 0, "2025-01", "CARD", 10, 90),
            (1, "Hair", 0, "2025-01", "COD", 40, 60), (1, "Hair", 0, "2025-01", "CARD", 10, 10),
            (2, "Hair", 0, "2025-01", "CARD", 500, 1),  # no cash on delivery here, so it does not count
            (1, "Soap", 5, "2025-01", "COD", 0, 1), (1, "Soap", 5, "2025-01", "UPI", 0, 1)]
    found = {r["payment_method"]: r for r in adjusted_return_odds(spark.createDataFrame(rows, COUNTS)).collect()}
    card = found["CARD"]
    assert (card["strata"], card["orders"], card["verdict"]) == (2, 240, "Rejected")
    assert card["crude_odds_ratio"] == pytest.approx(41 * 100 / (79 * 20))  # above 2
    assert card["adjusted_odds_ratio"] == pytest.approx((1 * 90 / 120 + 40 * 10 / 120) / (19 * 10 / 120 + 60 * 10 / 120))  # 0.62
    above = (1 - 20 * 11 / 120) + (40 - 100 * 50 / 120)
    spread = 20 * 100 * 11 * 109 / (120**2 * 119) + 100 * 20 * 50 * 70 / (120**2 * 119)
    assert card["chi_square"] == pytest.approx(above**2 / spread)
    assert tuple(found["UPI"])[1:] == (1, 2, None, None, None, None)


def test_numbers_are_found_and_compared_by_value(spark):
    texts = {"Sales of 1,234.50 rose 007 % in Q3, A12 and 3.": ["1234.5", "7", "3"], "A1.5 1.2.3 0.0 00 100 -5": ["5", "1.2", "3", "0", "0", "100", "5"],
             "né4 10.": ["10"], "": []}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", invented_figures.numbers_in(F.col("t"))).collect()} == texts


def test_invented_figures(spark):
    record = (1234.5, 1300.0, 65.5, {"COD": 44.4, "UPI": None}, ("COD", 2, 50.0), ("2025-03", 400.25), ("2024-11", 900.0, 100.1), 7)
    empty = (0.0, 0.0, 0.0, None, None, None, None, None)
    schema = "scope string, scope_value string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FINDINGS_SCHEMA)
    found = spark.createDataFrame([("all", None, *record), ("city", "Pune", *empty)], schema)
    replies = [
        (1, "all", None, "success", "From 1,234.50 to 1300: 44.40 of COD, 44 of UPI, 44 again. March 2025, November 2024, 2026."),
        (2, "all", None, "success", "900 then 100.10, 400.25, tier 2, 50%, 65.5, 7."), (3, "all", None, "Success", "99"),
        (4, "city", "Pune", "success", "0 and 12"), (5, "city", "pune", "success", "99"), (6, "city", None, "success", "99"),
        (7, "all", None, "success", None), (8, "all", None, "success", " "), (9, "all", None, "error", "99")]
    table = spark.createDataFrame(replies, "reply_id long, scope string, scope_value string, status string, narrative string")
    assert {tuple(r) for r in invented_figures.invented_figures(found, table).collect()} == {
        (1, "44", 2), (1, "2026", 1), (4, "12", 1)}
