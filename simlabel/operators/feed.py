"""Incoming report messages: latest version per report, upserts and word checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_COLUMNS = ("report_id", "event_id", "received_at", "occurred_at", "district", "source", "descript")


def latest_messages(
    feed: DataFrame,
    key_col: str = "report_id",
    order_cols: Sequence[str] = ("received_at", "event_id"),
    columns: Sequence[str] = FEED_COLUMNS,
) -> DataFrame:
    """One row per key: every column of its latest message (greatest ``order_cols``).

    Redelivered copies are identical, so they change nothing.  ``max_by`` is combined
    map-side, so a report with very many messages never gathers them in one task, and
    the result is the same whatever the order, batching or repetition of the input.
    """
    payload = [c for c in columns if c != key_col]
    latest = F.max_by(F.struct(*payload), F.struct(*order_cols))
    return feed.groupBy(key_col).agg(latest.alias("_m")).select(key_col, *[F.col(f"_m.{c}").alias(c) for c in payload])


def append_changes(updates: DataFrame, table_dir: str, batch: str | int) -> None:
    """Add one batch of versions to a keyed change table under ``table_dir``.

    Each batch has its own folder named by ``batch``; writing the same batch again
    replaces that folder, so a retried or replayed batch is applied once.
    """
    updates.write.mode("overwrite").parquet(f"{table_dir}/changes/batch={batch}")


def read_current(
    spark,
    table_dir: str,
    key_col: str = "report_id",
    order_cols: Sequence[str] = ("received_at", "event_id"),
    columns: Sequence[str] = FEED_COLUMNS,
) -> DataFrame:
    """The current table: the latest version of each key over all change sets.

    Because the latest version wins whatever the order of batches, applying batches in
    any order, in any split, or twice gives the same table.
    """
    changes = spark.read.parquet(f"{table_dir}/changes").drop("batch")
    return latest_messages(changes, key_col=key_col, order_cols=order_cols, columns=columns)
