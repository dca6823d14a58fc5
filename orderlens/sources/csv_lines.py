"""Landing CSV files of new orders, parsed line by line with Spark expressions.

Landing files arrive with their header on line 1, columns in any order and
sometimes an extra trailing column, so fields are bound by header *name*
rather than by position, which a fixed CSV schema cannot do. Lines are
held as (file_name, line_no, line) rows; every line is split, unquoted,
bound and typed with built-in functions, so the work spreads over the
cluster line by line. Lines that cannot become an order row are
quarantined with a reason instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import OUTER_WHITESPACE, WHITESPACE_CLASS
from orderlens.session import materialize

# The nine order columns a landing file carries, in the source's order.
ORDER_CSV_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "quantity",
    "discount_pct", "payment_method", "rating", "returned",
]
INTEGER_COLUMNS = ["quantity", "discount_pct", "rating", "returned"]
DATE_COLUMNS = ["order_date"]
NULL_TOKENS = ["NULL"]

# A comma and the field after it: quoted with doubled quotes inside, or up to the next comma.
# Nothing is tried twice (possessive), so a line takes time in proportion to its length.
_FIELD = ',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_NOT_BLANK = "[^" + WHITESPACE_CLASS[1:]
_INTEGER = "^[+-]?[0-9]+$"
_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _split(text: Column) -> Column:
    """Raw CSV fields of a line; the quote-aware split runs only on lines with quotes."""
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)) \
        .otherwise(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1)))


def _value(raw: Column) -> Column:
    """A raw field as its value: NULL token or empty field is NULL, quotes removed."""
    return (F.when(raw.isNull() | (raw == F.lit("")) | raw.isin(*NULL_TOKENS)
                   | (raw == F.lit('""')), F.lit(None).cast("string"))
            .otherwise(_unquote(raw)))


def _pos(name: str) -> str:
    return f"_pos_{name}"


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Split every data line and bind its fields to its file's header by name.

    The header is parsed once per file into the position of each order
    column; a data line then needs one split and a lookup per column.
    Columns: file_name, line_no, line (raw), blank, field_ok (field count
    matches the header), header_width, the position of each order column,
    and the nine order columns as text (``_raw_<name>``).
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    cleaned = lines.select("file_name", "line_no", "line", text.alias("text"))
    header = F.transform(_split(F.col("text")),
                         lambda h: F.regexp_replace(_unquote(h), OUTER_WHITESPACE, ""))
    headers = (cleaned.filter(F.col("line_no") == 1)
               .select("file_name", header.alias("header"))
               .select("file_name", F.size("header").alias("header_width"),
                       *[F.array_position("header", F.lit(c)).cast("int").alias(_pos(c))
                         for c in ORDER_CSV_COLUMNS]))
    data = cleaned.filter(F.col("line_no") > 1).join(headers, "file_name", "left")
    fields = data.select("*", _split(F.col("text")).alias("_fields"))
    blank = ~F.col("text").rlike(_NOT_BLANK)
    values = [F.when(F.col(_pos(c)) > 0, _value(F.try_element_at(F.col("_fields"), F.col(_pos(c)))))
              .alias(f"_raw_{c}") for c in ORDER_CSV_COLUMNS]
    return fields.select(
        "file_name", "line_no", "line", blank.alias("blank"),
        (F.size("_fields") == F.col("header_width")).alias("field_ok"),
        *[_pos(c) for c in ORDER_CSV_COLUMNS], *values)


def split_landing_lines(lines: DataFrame) -> DataFrame:
    """Header and data lines as fields: file_name, line_no, ``names`` (of the file's header) and ``values``.

    The header line has NULL for every value. Blank lines and lines with another
    number of fields than their header are left out.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    split = lines.filter((F.col("line_no") == 1) | text.rlike(_NOT_BLANK)).select("file_name", "line_no", _split(text).alias("fields"))
    names = F.transform("fields", lambda h: F.regexp_replace(_unquote(h), OUTER_WHITESPACE, ""))
    headers = split.filter("line_no = 1").select("file_name", names.alias("names"))
    values = F.transform("fields", lambda f: F.when(F.col("line_no") > 1, _value(f)))
    # A generator, so that the filter does not repeat the split.
    return split.join(headers, "file_name").select("file_name", "line_no", "names", F.inline(F.filter(
        F.array(F.struct(values.alias("values"))), lambda row: F.size(row["values"]) == F.size("names"))))


def _bad_value(name: str) -> Column:
    v = F.col(f"_raw_{name}")
    if name in INTEGER_COLUMNS:
        ok = v.rlike(_INTEGER) & v.try_cast("int").isNotNull()
    elif name in DATE_COLUMNS:
        ok = v.rlike(_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    else:
        return F.lit(False)
    return v.isNotNull() & ~F.coalesce(ok, F.lit(False))


def _typed(name: str) -> Column:
    v = F.col(f"_raw_{name}")
    # Good lines are validated already; the try_ forms keep rows that are
    # about to be dropped from failing the cast.
    if name in INTEGER_COLUMNS:
        return v.try_cast("int").alias(name)
    if name in DATE_COLUMNS:
        return F.try_to_date(v, "yyyy-MM-dd").alias(name)
    return v.alias(name)


_CHECKED = [c for c in ORDER_CSV_COLUMNS if c in INTEGER_COLUMNS or c in DATE_COLUMNS]


def classify_landing_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its verdict: 'ok', 'blank', 'no_header', 'field_count' or 'bad_value'.

    ``bad_column`` is the first column, in the file's header order, whose
    value fails its type.
    """
    parsed = parse_landing_lines(lines)
    flagged = parsed.select("*", *[_bad_value(c).alias(f"_bad_{c}") for c in _CHECKED])
    first_pos = F.least(*[F.when(F.col(f"_bad_{c}"), F.col(_pos(c))) for c in _CHECKED])
    first_name = F.coalesce(*[F.when(F.col(f"_bad_{c}") & (F.col(_pos(c)) == first_pos), F.lit(c))
                              for c in _CHECKED])
    status = (F.when(F.col("blank"), F.lit("blank"))
              .when(F.col("field_ok").isNull(), F.lit("no_header"))
              .when(~F.col("field_ok"), F.lit("field_count"))
              .when(first_pos.isNotNull(), F.lit("bad_value"))
              .otherwise(F.lit("ok")))
    return flagged.select("*", status.alias("status"),
                          F.when(F.col("field_ok") & ~F.col("blank"), first_name).alias("bad_column"))


def _rows_where(df: DataFrame, keep: Column, cols: list[Column]) -> DataFrame:
    """``cols`` of the rows where ``keep`` holds.

    Written as a generator over a one-element array rather than a filter:
    a filter would be pushed below the projection and repeat the whole
    line parse inside its condition, while the generator evaluates each
    line once.
    """
    row = F.array(F.struct(*cols))
    return df.select(F.inline(F.filter(row, lambda _: keep)))


def _good_columns() -> list[Column]:
    return [F.col("file_name"), F.col("line_no"), *[_typed(c) for c in ORDER_CSV_COLUMNS]]


def _reject_columns() -> list[Column]:
    return [F.col("file_name"), F.col("line_no"), F.col("status").alias("reason"),
            F.col("bad_column"), F.col("line")]


def ingest_order_lines(lines: DataFrame) -> DataFrame:
    """Typed order rows of the good lines, bound by header name.

    Columns: file_name, line_no and the nine order columns; text is kept
    byte for byte apart from CSV quoting (payment_method keeps its padding).
    """
    classified = classify_landing_lines(lines)
    return _rows_where(classified, F.col("status") == F.lit("ok"), _good_columns())


def reject_order_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines: file_name, line_no, reason, bad_column, line (raw text)."""
    classified = classify_landing_lines(lines)
    bad = ~F.col("status").isin("ok", "blank")
    return _rows_where(classified, bad, _reject_columns())


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line but headers and blanks: file_name, line_no, the nine order columns
    (NULL for a bad line), ``reason`` and ``bad_column`` (NULL for a good one) and ``line``."""
    classified = classify_landing_lines(lines)
    good = F.col("status") == "ok"
    values = [F.when(good, _typed(c)).alias(c) for c in ORDER_CSV_COLUMNS]
    return _rows_where(classified, F.col("status") != "blank", [
        F.col("file_name"), F.col("line_no"), *values, F.when(~good, F.col("status")).alias("reason"),
        F.col("bad_column"), F.col("line")])


def store_landing_lines(lines: DataFrame, path: str) -> DataFrame:
    """Judge every line once and store orders and rejects side by side, in folders by ``kind``.

    Returns the rows of ``judged_lines`` with their ``kind`` (``orders`` or
    ``rejects``), read back. Only rejects keep their raw line.
    """
    good = F.col("reason").isNull()
    judged = judged_lines(lines).withColumn("kind", F.when(good, "orders").otherwise("rejects")).withColumn(
        "line", F.when(~good, F.col("line")))
    judged.write.partitionBy("kind").parquet(path)
    # With a declared schema a set without a single line reads as no rows.
    return lines.sparkSession.read.schema(judged.schema).parquet(path)


def landing_receipts(lines: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per file: how many of its lines became orders, and what they hold.

    ``judged`` is the stored table of the same ``lines``. Columns: file_name,
    data_lines, good_orders, rejected_lines, first_rejected_line, units,
    first_order_date, last_order_date.
    """
    rejected = F.col("kind") == "rejects"
    files = lines.filter("line_no = 1").select("file_name")  # a file may hold nothing but its header
    rows = judged.select("file_name", "kind", "line_no", "quantity", "order_date").unionByName(files, allowMissingColumns=True)
    return rows.groupBy("file_name").agg(
        F.count("kind").alias("data_lines"), F.count_if(F.col("kind") == "orders").alias("good_orders"),
        F.count_if(rejected).alias("rejected_lines"),
        F.min(F.when(rejected, F.col("line_no"))).cast("bigint").alias("first_rejected_line"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Landing CSV files as (file_name, line_no, line) rows, each file read in many tasks.

    Spark reads a large file in splits that don't know where their lines stand
    in it. So the lines are stored as read, counted per split, and numbered from
    the counts of the splits before theirs; there is one count per split, however
    long the file. Only a newline ends a line. ``file_name`` is the file's path,
    or the name in ``file_name=...`` if the files lie in such folders.
    """
    reader = spark.read.option("lineSep", "\n")
    text = reader.text(path)
    name = F.col("_metadata.file_path")
    if "file_name" in text.columns:
        text, name = reader.schema("value string, file_name string").text(path), F.col("file_name")
    lines = materialize(text.select(
        name.alias("file_name"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")), name="landing-lines")
    counts = lines.groupBy("file", "split").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("start"))
    return lines.join(starts, ["file", "split"]).select("file_name", (F.col("at") + F.col("start")).alias("line_no"), "line")
