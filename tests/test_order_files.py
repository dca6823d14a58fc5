"""Loading orders from landing files: admission, receipts, column types and CSV tables.

All lines, orders and names here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.sources import csv_lines, csv_types, order_load, tables, warehouse
from tests.conftest import rows

HEADER = ["order_id", "customer_id", "product_id", "order_date", "quantity", "discount_pct", "payment_method", "rating", "returned"]
LINES = "file_name string, line_no int, line string"


@pytest.fixture(scope="module")
def shop(spark):
    """A few orders, customers and products, and landing lines that break every rule."""
    rng = random.Random(4)

    def order(order_id):
        return [order_id, rng.choice(["C1", "C2", "C3", "c1", ""]), rng.choice(["P1", "P2", "P9"]), "2025-01-0" + rng.choice("12"),
                rng.choice(["1", "1", "2", "x", "NULL"]), rng.choice(["", "0"]), rng.choice(["COD", " cod ", "CARD"]),
                rng.choice(["", "5"]), rng.choice("01")]

    stored = [order(f"O{i}") for i in rng.sample(range(300), 60)]
    stored = [o for o in stored if o[4] not in ("x", "NULL")]
    lines = []
    for file in ("b.csv", "a.csv"):
        columns = rng.sample(HEADER, len(HEADER)) + ["channel"]
        lines.append((file, 1, ",".join(columns)))
        for n in range(2, 500):
            values = dict(zip(HEADER, order(f"O{rng.randrange(600)}")), channel="web")
            line = ",".join(f'"{v}"' if v != v.strip() else v for v in (values[c] for c in columns))
            lines.append((file, n, rng.choice(["", "  ", "O1,C1"]) if rng.random() < 0.05 else line))
    typed = lambda o: [o[0], o[1] or None, o[2], dt.date.fromisoformat(o[3]), int(o[4]), int(o[5]) if o[5] else None, o[6],
                       int(o[7]) if o[7] else None, int(o[8]), None]
    return (lines, stored, spark.createDataFrame(lines, LINES).repartition(5),
            spark.createDataFrame([typed(o) for o in stored + stored[:3]], tables.ORDERS_SCHEMA),
            spark.createDataFrame([("C1",), ("C2",), ("C2",), (None,)], "customer_id string"),
            spark.createDataFrame([("P1",), ("P2",)], "product_id string"))


def admitted_one_by_one(lines, stored) -> dict:
    """The outcome of every line, from a plain loop over the lines in order."""
    key = lambda o: (*[v if v != "NULL" else "" for v in o[1:6]], o[6].strip().upper(), *o[7:9])
    headers = {file: line.split(",") for file, n, line in lines if n == 1}
    outcome, seen, left = {}, {o[0] for o in stored}, {}
    for file, n, line in sorted(lines):
        if n == 1 or not line.strip():
            continue
        fields = next(csv.reader([line]))
        if len(fields) != len(headers[file]):
            outcome[file, n] = (None, "unreadable", None)
            continue
        values = dict(zip(headers[file], fields))
        o = [values[c] for c in HEADER]
        if o[4] == "x":
            outcome[file, n] = (None, "unreadable", None)
        elif o[4] == "NULL" or not o[1]:
            outcome[file, n] = (o[0], "missing_value", None)
        elif o[1] not in ("C1", "C2"):
            outcome[file, n] = (o[0], "unknown_customer", None)
        elif o[2] == "P9":
            outcome[file, n] = (o[0], "unknown_product", None)
        elif o[0] in seen:
            outcome[file, n] = (o[0], "known_order", None)
        else:
            left[file, n] = o
            seen.add(o[0])
    for place, o in left.items():
        repeats = [s[0] for s in stored if key(s) == key(o)] or [s[0] for s in left.values() if key(s) == key(o) and s[0] < o[0]]
        outcome[place] = (o[0], "double_submission" if repeats else "loaded", min(repeats, default=None))
    return outcome


def test_lines_are_admitted_in_order(shop):
    lines, stored, table, orders, customers, products = shop
    found = order_load.admit_order_lines(table, orders, customers, products).collect()
    want = admitted_one_by_one(lines, stored)
    assert {(r["file_name"], r["line_no"]): (r["order_id"], r["outcome"], r["repeats_order_id"]) for r in found} == want
    assert len({outcome for _, outcome, _ in want.values()}) == 7 and len(found) == len(want)


def test_loading_twice_adds_nothing(spark, data_dir):
    folder = f"{data_dir}/odd"
    first = rows(jobs.landed_order_load(spark, folder))
    table = "`{}`.`orders`".format(jobs._store_of(spark, folder, "order_load")[0])
    stored = rows(spark.table(table))
    loaded = [r for r in first if "loaded" in r]
    assert loaded and len(stored) == len(loaded) + tables.read_table(spark, folder, "shop_orders").count()
    assert rows(jobs.landed_order_load(spark, folder)) == first
    assert rows(spark.table(table)) == stored


def test_receipts_account_for_every_line(spark, shop, tmp_path):
    lines, *_ = shop
    table = spark.createDataFrame([*lines, ("header.csv", 1, ",".join(HEADER)), ("blank.csv", 1, "a"), ("blank.csv", 2, "")], LINES)
    judged = csv_lines.store_landing_lines(table, f"{tmp_path}/landed")
    found = {r["file_name"]: r for r in csv_lines.landing_receipts(table, judged).collect()}
    assert set(found) == {"a.csv", "b.csv", "header.csv", "blank.csv"}
    assert tuple(found["header.csv"])[1:] == (0, 0, 0, None, 0, None, None)
    good = csv_lines.ingest_order_lines(table).groupBy("file_name").agg(F.count("*"), F.sum("quantity")).collect()
    bad = csv_lines.reject_order_lines(table).groupBy("file_name").agg(F.count("*"), F.min("line_no")).collect()
    assert {tuple(r) for r in good} == {(f, found[f]["good_orders"], found[f]["units"]) for f in ("a.csv", "b.csv")}
    assert {tuple(r) for r in bad} == {(f, found[f]["rejected_lines"], found[f]["first_rejected_line"]) for f in ("a.csv", "b.csv")}
    assert all(r["data_lines"] == r["good_orders"] + r["rejected_lines"] for r in found.values())


def test_fields_follow_the_quotes(spark):
    fields = ['', 'a', '"a"', '"a,b"', '"say ""x"", ok"', '""', '5" pipe', '" x "']
    values = [None, 'a', 'a', 'a,b', 'say "x", ok', None, '5" pipe', ' x ']
    pairs = list(itertools.product(range(len(fields)), repeat=2))
    lines = [("f", 1, "order_id,payment_method")] + [("f", n, f"{fields[i]},{fields[j]}\r") for n, (i, j) in enumerate(pairs, 2)]
    found = {r["line_no"]: (r["order_id"], r["payment_method"])
             for r in csv_lines.ingest_order_lines(spark.createDataFrame(lines, LINES)).collect()}
    # A line of two empty fields is not blank.
    assert found == {n: (values[i], values[j]) for n, (i, j) in enumerate(pairs, 2)}


def test_long_lines_with_many_quotes(spark):
    text = '"' + '""' * 1_000_000 + '"'
    lines = [("f", 1, "order_id,payment_method"), ("f", 2, f"O1,{text}"), ("f", 3, '"' * 1_999_999), ("f", 4, '"a,' * 500_000),
             ("f", 5, " " * 1_000_000)]
    found = csv_lines.judged_lines(spark.createDataFrame(lines, LINES)).select("line_no", "reason", F.length("payment_method"))
    assert {tuple(r) for r in found.collect()} == {(2, None, 1_000_000), (3, "field_count", None), (4, "field_count", None)}


def type_of(values) -> str | None:
    def fits_date(v):
        try:
            return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", v)) and bool(dt.date.fromisoformat(v))
        except ValueError:
            return False
    if not values:
        return None
    for name, fits in (("bigint", lambda v: re.fullmatch("-?[0-9]+", v)), ("double", lambda v: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v)),
                       ("date", fits_date)):
        if all(map(fits, values)):
            return name
    return "string"


def test_column_types_of_landing_files(spark):
    rng = random.Random(8)
    kinds = [["1", "-20"], ["1", "2.50"], ["2025-01-31"], ["2025-02-30", "2025-01-01"], ["1", "2025-01-31"], ["", "NULL"], [" 1", "1"], ["two", "1"]]
    lines, seen = [], {}
    for file in "abcdef":
        names = rng.sample(["one", "two", "three", "four"], 3)
        lines.append((file, 1, ",".join(names) + "\r"))
        seen.update({(file, i, name): [] for i, name in enumerate(names, 1)})
        values = {name: rng.choice(kinds) for name in names}
        for n in range(2, 2 if file == "f" else 9):
            row = [rng.choice(values[name]) for name in names]
            lines.append((file, n, ",".join(row) + "\r"))
            for i, (name, v) in enumerate(zip(names, row), 1):
                seen[file, i, name].append(v)
        lines += [(file, 20, ""), (file, 21, "x,y"), (file, 22, "x,y,z,0")]
    table = spark.createDataFrame(lines, LINES).repartition(7)
    present = lambda vs: [v for v in vs if v not in ("", "NULL")]
    overall = {name: type_of([v for (_, _, n), vs in seen.items() if n == name for v in present(vs)]) for _, _, name in seen}
    want = {(*key, type_of(present(vs)), overall[key[2]], len(vs) - len(present(vs))) for key, vs in seen.items()}
    assert {tuple(r) for r in csv_types.column_types(table).collect()} == want
    typed = csv_types.typed_lines(table, {"one": "double", "two": "string"})
    assert [f.dataType.simpleString() for f in typed.schema][2:] == ["double", "string"]
    assert typed.count() == sum(len(vs) for (_, i, _), vs in seen.items() if i == 1)


def test_saved_csv_tables_come_back_unchanged(spark, tmp_path):
    odd = [None, "", "NULL", " x ", "a,b", 'say "hi"', '"', '""', "a\nb", "a\r\nb", "\r", "é ", "\\", '\\"', "#x", "\0", '"a', "\n"]
    schema = tables.PRODUCTS_SCHEMA
    kept = [(a, b, None, None if i % 3 else i) for i, (a, b) in enumerate(itertools.product(odd, repeat=2))]
    df = spark.createDataFrame(kept, "product_id string, product_name string, category string, price int")
    tables.save_as_csv(tables.conform(df, schema).select(*reversed(schema.names)).repartition(3), f"{tmp_path}/t")
    assert rows(tables.read_saved_csv(spark, f"{tmp_path}/t", schema)) == rows(tables.conform(df, schema))


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_findings_from_csv_equal_those_from_parquet(spark, data_dir, tmp_path, source):
    folder = f"{data_dir}/{source}"
    good = csv_lines.ingest_order_lines(tables.read_table(spark, folder, "order_csv_lines"))
    tables.conform(good, tables.ORDERS_SCHEMA).write.parquet(f"{tmp_path}/shop_orders.parquet")
    for name in ("shoppers", "catalog"):
        tables.read_table(spark, folder, name).write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.findings_from_csv_files(spark, folder).collect()
    assert [str(r) for r in found] == [str(r) for r in jobs.order_findings(spark, str(tmp_path)).collect()]


def test_recreated_tables_keep_nothing_of_the_old(spark, data_dir, tmp_path):
    t = tables.load_shop(spark, f"{data_dir}/odd")
    spark.sql(f"CREATE DATABASE recreated LOCATION '{tmp_path}/db'")
    # An older definition: a column less, one more, another type, and folders by city.
    old = t.customers.drop("signup_date").withColumns({"city_tier": F.lit("two"), "note": F.lit("old")})
    old.write.partitionBy("city").option("path", f"{tmp_path}/db/customers").saveAsTable("recreated.customers")
    first = rows(warehouse.recreate_tables(spark, "recreated", f"{tmp_path}/db", t.orders, t.customers, t.products))
    assert ("customers", 5, "signup_date", "date", t.customers.filter("signup_date is not null").count()) in first
    assert len(first) == 9 + 6 + 4
    assert rows(spark.table("recreated.customers")) == rows(t.customers.drop("loyalty_tier"))
    assert not [p for p in (tmp_path / "db" / "customers").iterdir() if "=" in p.name]
    assert rows(warehouse.recreate_tables(spark, "recreated", f"{tmp_path}/db", t.orders, t.customers, t.products)) == first
