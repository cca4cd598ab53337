"""Cleaning raw report rows into typed observations.

Cleaning is a single projection over the raw rows: no shuffle, and each output row
depends on its input row only, so it runs the same in batch and in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume import schemas as S
from brume.functions.parsing import (
    is_decimal_text,
    missing_marker_to_null,
    parse_decimal,
    parse_utc_instant,
)
from brume.operators.repeats import split_repeated


def rename_columns(df: DataFrame, mapping: dict[str, str] = S.RAW_TO_CLEAN) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def coerce_numeric(df: DataFrame, columns: list[str], strict: bool = True) -> DataFrame:
    """Parse text columns to double after turning the missing marker into NULL.

    Strict parsing fails the job on any other text (the ANSI cast raises); lenient
    parsing gives NULL for text that is not a finite decimal number.
    """
    out = {}
    for c in columns:
        text = missing_marker_to_null(F.col(c))
        out[c] = text.cast("double") if strict else parse_decimal(text)
    return df.withColumns(out)


def clean_column(raw_name: str) -> Column:
    """Expression turning one raw text field into its clean, typed column."""
    clean_name = S.RAW_TO_CLEAN[raw_name]
    raw = F.col(raw_name)
    if clean_name == "timestamp":
        value = parse_utc_instant(raw)
    elif clean_name in S.CLEAN_NUMERIC_COLUMNS:
        value = parse_decimal(raw)
    else:
        value = missing_marker_to_null(raw)
    return value.alias(clean_name)


def clean_observations(raw: DataFrame) -> DataFrame:
    """Raw report rows (32 text fields) to the 21 clean columns, one row per input row.

    Drops the unused fields, renames, reads ``valid`` as a UTC instant, turns cells
    exactly ``M`` into NULL and parses the 15 numeric fields. Numeric text that is not
    a finite decimal number (such as ``T`` for a trace of rain) becomes NULL here;
    :func:`numeric_parse_failures` lists those cells.
    """
    kept = [raw for raw, _ in S.RENAMES]
    return raw.select(*[clean_column(c) for c in kept])


def numeric_parse_failures(raw: DataFrame) -> DataFrame:
    """Every raw numeric cell that is neither a number nor the missing marker.

    One row per (station, valid, column_name, text) with the number of failing
    cells. The cells are unpivoted only after the failing ones are kept, so the
    expansion touches a few cells, not every row.
    """
    cells = F.array(
        *[
            F.when(
                F.col(c).isNotNull() & (F.col(c) != F.lit("M")) & ~F.coalesce(is_decimal_text(F.col(c)), F.lit(False)),
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")),
            )
            for c in S.RAW_NUMERIC_COLUMNS
        ]
    )
    failing = F.filter(cells, lambda x: x.isNotNull())
    return (
        raw.select("station", "valid", failing.alias("cells"))
        .filter(F.size("cells") > 0)
        .select("station", "valid", F.explode("cells").alias("cell"))
        .select("station", "valid", "cell.column_name", "cell.text")
        .groupBy("station", "valid", "column_name", "text")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def row_digest(columns: list[str] = S.RAW_COLUMNS) -> Column:
    """SHA-256 of the raw fields, encoded without ambiguity (each field as its
    length and text, NULL as a distinct marker): equal digests mean equal rows.

    Grouping by the digest instead of all fields keeps shuffle keys at 32 bytes
    however long the coded report text is.
    """
    parts = [
        F.coalesce(F.concat(F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
        for c in columns
    ]
    return F.sha2(F.concat_ws("|", *parts), 256)


def drop_duplicate_reports(raw: DataFrame) -> DataFrame:
    """One copy of each distinct raw row; corrected versions of a report all stay.

    Rows without a repeat stay where they are. Of the others ``dropDuplicates`` aggregates
    partially before the shuffle, so a group of exact repeats collapses on the map side
    however large it is.
    """
    alone, others = split_repeated(raw, S.RAW_COLUMNS)
    return alone.unionByName(others.dropDuplicates(S.RAW_COLUMNS))


def conflicting_reports(raw: DataFrame) -> DataFrame:
    """Station-times reported more than once with different contents.

    Two aggregation levels: rows per distinct version (keyed by the row digest),
    then per (station, valid): total rows, versions and whether any version is a
    correction (``COR`` in the coded text). Both levels combine partially on the
    map side, and the coded text never travels through the shuffle.
    """
    versions = raw.groupBy("station", "valid", row_digest().alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.coalesce(F.col("metar").contains(" COR "), F.lit(False))).alias("_cor"),
    )
    return (
        versions.groupBy("station", "valid")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.max("_cor").alias("corrected"),
        )
        .filter(F.col("versions") >= 2)
    )
