"""Row-level operators: repeats, dedupe, rule checks with quarantine, sampling.

Groups of identical rows may be very large (a logger that repeats one record), so
repeats are always counted with an aggregate that combines on the map side; no
operator here gathers a group of copies into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverwise.functions.text import quoted
from coverwise.operators.broadcast import broadcast_if_small


def _quoted(cols: Sequence[str]) -> list[Column]:
    return [F.col(quoted(c)) for c in cols]


def copy_groups(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows with the number of times each occurs (NULL equals NULL)."""
    return df.groupBy(*_quoted(df.columns)).agg(F.count(F.lit(1)).alias(count_col))


def duplicate_groups(df: DataFrame, report: Sequence[str], count_col: str = "copies", max_bytes: int = 64 << 20) -> DataFrame:
    """Groups of two or more identical rows: the ``report`` columns and the copy count.

    A first pass counts hashes of the rows, which are small however wide a row is. Only rows
    whose hash occurs again are then grouped as a whole, so ``df`` has to give the same
    rows twice. The hashes are broadcast when their measured size allows.
    """
    # Maps have no hash, and texts that are equal under a collation may have different ones.
    hashed = [c for c, t in df.dtypes if "map<" not in t and "collate" not in t]
    row_hash = F.xxhash64(F.lit(0), *_quoted(hashed)).alias("_hash")
    again = df.select(row_hash).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    columns = _quoted(df.columns)
    likely = df.select(*columns, row_hash).join(broadcast_if_small(again, 16, max_bytes), "_hash", "left_semi").select(*columns)
    return copy_groups(likely, count_col).where(F.col(count_col) > 1).select(*_quoted(report), count_col)


def stored_position() -> list[Column]:
    """What tells the rows of a table read from Parquet files apart, equal rows too: file name and place in the file."""
    return [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")]


def first_stored(df: DataFrame, keys: Sequence[str], max_bytes: int = 64 << 20) -> DataFrame:
    """One whole row per distinct key (NULL is a key value) of a table read from Parquet files: the first one stored.

    A first scan reads only the keys and picks a row position for each. A second one reads
    whole rows and keeps those at the chosen positions, which are broadcast when their
    measured size allows. No whole row is sorted or aggregated.
    """
    columns = _quoted(df.columns)
    place = stored_position()
    chosen = df.select(*_quoted(keys), *place).groupBy(*_quoted(keys)).agg(F.min(F.struct("_file", "_row")).alias("_first")).select("_first.*")
    return df.select(*columns, *place).join(broadcast_if_small(chosen, 128, max_bytes), ["_file", "_row"], "left_semi").select(*columns)


def dedupe(df: DataFrame, keys: Sequence[str], order_by: str | None = None) -> DataFrame:
    """One whole input row per distinct key (NULL is a key value).

    The row is kept as one struct, so its columns always come from the same input
    row. Without ``order_by`` which row is open; with it, the row with the smallest
    ``order_by`` value is kept, repeatably. One aggregate, combined on the map side; for
    wide tables read from files, :func:`first_stored` moves less.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*_quoted(others))
    pick = F.min_by(row, F.col(order_by)) if order_by else F.first(row)
    kept = df.groupBy(*_quoted(keys)).agg(pick.alias("_row"))
    return kept.select(*[F.col(f"`{c}`") if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


def sample_rows(df: DataFrame, fraction: float, seed: int = 42, identity: Sequence[Column] | None = None) -> DataFrame:
    """Random sample: a row is kept with probability ``fraction``, by a hash of ``identity`` and ``seed``.

    One seed gives the same rows however the data is partitioned. ``identity`` is what tells
    rows apart: :func:`stored_position` for a table read from Parquet files, so that each
    copy of a row is drawn for itself. Without it all columns count, and equal rows are kept
    or left together.
    """
    told_apart = _quoted(df.columns) if identity is None else identity
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *told_apart), 11) / F.lit(float(1 << 53))
    return df.where(draw < fraction)


def check_rules(
    df: DataFrame, rules: Mapping[str, Column], repeat_rule: str | None = None, copies_col: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check each row against named rules (a Column that is true when the row fails).

    With ``repeat_rule``, a row equal in all columns to an earlier one also fails
    that rule; of ``k`` identical rows the first passes it and ``k - 1`` fail.

    Returns ``(counts, valid, quarantine)``:

    - ``counts``: ``reason``, ``rows`` for every rule, 0 when nothing fails;
    - ``valid``: rows failing no rule (one copy of a repeated row);
    - ``quarantine``: failing rows with ``reasons`` (array) and ``copies``, the number
      of input rows the entry stands for. Copies are kept as a count so that a huge
      group of repeats is one entry rather than a huge group of rows.

    With ``copies_col``, ``df`` is already one row per distinct row, with the number
    of identical input rows in that column (see :func:`copy_groups`).
    """
    names = list(rules)
    cols = [c for c in df.columns if c != copies_col]
    failed = F.filter(
        F.array(*[F.when(F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )
    if repeat_rule is None:
        checked = df.withColumn("reasons", failed).withColumn("copies", F.lit(1).cast("long"))
        entries = checked
    else:
        grouped = df.withColumnRenamed(copies_col, "_k") if copies_col else copy_groups(df, "_k")
        grouped = grouped.withColumn("reasons", failed)
        first = grouped.withColumn("copies", F.lit(1).cast("long"))
        later = grouped.where(F.col("_k") > 1).withColumn("copies", F.col("_k") - 1).withColumn(
            "reasons", F.concat(F.col("reasons"), F.array(F.lit(repeat_rule)))
        )
        entries = first.unionByName(later).drop("_k")
    all_names = names + ([repeat_rule] if repeat_rule else [])
    counted = entries.select(F.explode("reasons").alias("reason"), "copies").groupBy("reason").agg(F.sum("copies").alias("rows"))
    every = df.sparkSession.createDataFrame([(n,) for n in all_names], "reason string")
    counts = every.join(counted, "reason", "left").select("reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    valid = entries.where(F.size("reasons") == 0).select(*_quoted(cols))
    quarantine = entries.where(F.size("reasons") > 0)
    return counts, valid, quarantine
