"""Curation: raw pages to flat ``(name, imageUrl)`` rows.

Each non-null element of a non-null ``cards`` array gives one record. A record is kept when
its ``imageUrl`` is neither null nor ``''`` (a single space is kept); a null name becomes
``''``. Nothing is trimmed, case-folded or deduplicated, so repeated records and pages landed
twice give repeated rows. The whole job is one narrow stage: explode, filter and project fuse
under whole-stage codegen, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_records(df: DataFrame, array_col: str = "cards", keep: Sequence[str] = (),
                    alias: str = "rec", with_pos: bool = False) -> DataFrame:
    """One row per element of ``array_col``; null and empty arrays give no rows.

    Null elements are kept as null ``rec`` values. ``with_pos`` adds the 0-based index ``pos``.
    """
    cols = [F.col(c) for c in keep]
    if with_pos:
        return df.select(*cols, F.posexplode(array_col).alias("pos", alias))
    return df.select(*cols, F.explode(array_col).alias(alias))


def expand_struct(df: DataFrame, struct_col: str = "rec", keep: Sequence[str] = ()) -> DataFrame:
    """Lift the fields of a struct column one level up into top-level columns."""
    return df.select(*keep, f"{struct_col}.*")


def fill_strings(df: DataFrame, value: str = "", subset: Iterable[str] | None = None) -> DataFrame:
    """Replace nulls in top-level string columns; numeric and nested columns stay as they are."""
    return df.fillna(value, subset=list(subset) if subset is not None else None)


def require_nonempty(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose ``cols`` are neither null nor exactly ``''``; white space counts as a value."""
    cond = None
    for c in cols:
        this = F.col(c).isNotNull() & (F.col(c) != F.lit(""))
        cond = this if cond is None else cond & this
    return df.where(cond)


def kept_record(rec: Column) -> Column:
    """True for a record that curation keeps: non-null, with a non-empty ``imageUrl``."""
    image = rec.getField("imageUrl")
    return rec.isNotNull() & image.isNotNull() & (image != F.lit(""))


def curated_rows(raw: DataFrame, keep: Sequence[str] = (), array_col: str = "cards",
                 with_pos: bool = False) -> DataFrame:
    """The curated ``(name, imageUrl)`` rows of raw pages, plus the page columns in ``keep``.

    The image filter is applied to the exploded struct before the name is filled, so it can be
    evaluated right after the generator.
    """
    exploded = explode_records(raw, array_col, keep=keep, with_pos=with_pos)
    extra = ["pos"] if with_pos else []
    return exploded.where(kept_record(F.col("rec"))).select(
        *keep,
        *extra,
        F.coalesce(F.col("rec.name"), F.lit("")).alias("name"),
        F.col("rec.imageUrl").alias("imageUrl"),
    )


def fold_column_names(df: DataFrame) -> DataFrame:
    """Lower-case the column names, as an unquoted SQL identifier is stored."""
    return df.toDF(*[c.lower() for c in df.columns])


def flatten_records(raw: DataFrame, string_fields: Sequence[str], other_fields: Sequence[str],
                    keep: Sequence[str] = ("page_id", "snapshot_date")) -> DataFrame:
    """One row per array element (null elements included) with every record field as a column.

    Null top-level strings become ``''``; other fields are copied unchanged.
    """
    exploded = explode_records(raw, keep=keep, with_pos=True)
    cols = [F.col(c) for c in keep] + [F.col("pos").cast("int").alias("pos")]
    cols += [F.coalesce(F.col(f"rec.{f}"), F.lit("")).alias(f) for f in string_fields]
    cols += [F.col(f"rec.{f}").alias(f) for f in other_fields]
    return exploded.select(*cols)
