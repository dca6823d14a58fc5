"""Column types of landing CSV files, inferred from their values.

Types form a lattice: every bigint fits double, and everything fits string. For
each column it is enough to know which types all values fit, so files, and parts of files,
are judged apart and their answers combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.csv_lines import split_landing_lines

# Types from narrow to wide; text that fits none of them is a string.
_NUMBER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NARROW_TYPES = ("bigint", "double", "date")


def _fits(value: Column) -> dict[str, Column]:
    return {"bigint": value.rlike(_NUMBER) & value.try_cast("bigint").isNotNull(),
            "double": value.rlike(_DECIMAL),
            "date": value.rlike(_DAY) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()}


def _type(prefix: str) -> Column:
    """The first type that all values fit; NULL if there was no value."""
    found = F.when(F.col(f"{prefix}bigint").isNull(), F.lit(None).cast("string"))
    for name in NARROW_TYPES:
        found = found.when(F.col(f"{prefix}{name}"), name)
    return found.otherwise("string")


def column_types(lines: DataFrame) -> DataFrame:
    """One row per file and header column, with the type of its values there and in all files.

    Columns: file_name, position (from 1), column_name, file_type, set_type,
    missing_values. Blank lines and lines with another number of fields than the
    header are left out. A digit string too long for a bigint is a double.
    """
    rows = split_landing_lines(lines)
    cells = rows.select("file_name", F.posexplode(F.arrays_zip(F.col("names").alias("name"), F.col("values").alias("value"))))
    value = F.col("col.value")
    # The header line counts as a row without values, so that a file with nothing else has its columns too.
    by_file = cells.groupBy("file_name", (F.col("pos") + 1).alias("position"), F.col("col.name").alias("column_name")).agg(
        *[F.bool_and(F.when(value.isNotNull(), fits)).alias(name) for name, fits in _fits(value).items()],
        (F.count(F.lit(1)) - F.count(value) - 1).alias("missing_values"))
    by_name = by_file.groupBy("column_name").agg(*[F.bool_and(name).alias(f"all_{name}") for name in NARROW_TYPES])
    return by_file.join(by_name, "column_name").select(
        "file_name", "position", "column_name", _type("").alias("file_type"), _type("all_").alias("set_type"), "missing_values")


def typed_lines(lines: DataFrame, types: dict[str, str]) -> DataFrame:
    """All files as one table: file_name, line_no and a column per entry of ``types``, bound by header name."""
    rows = split_landing_lines(lines).filter("line_no > 1")
    place = {name: F.array_position("names", F.lit(name)) for name in types}
    return rows.select("file_name", "line_no", *[
        F.when(at > 0, F.try_element_at("values", at.cast("int"))).try_cast(types[name]).alias(name) for name, at in place.items()])
