"""The clean ledger kept current while ledger extract rows arrive, late rows included.

The stream types and remaps each arriving row (a stream-static join with the resolved merger
rules) and keeps the running (site, year, month, code, label, source) sums in the state store.
Every micro-batch merges the groups it changed into the clean ledger table, whose months it replaces.
Late rows for earlier months simply update their group. A group, once seen, never disappears and only
its sums change. So of each code and month, the group with the smallest (label, source) is either the one
that the table holds or one that the batch changed, and no other groups need to be kept beside the state.
After all rows have arrived the table equals the batch build row for row, in whatever order the rows came.

State holds one entry per group, i.e. grows with the ledger's distinct lines, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.ledger import (LEDGER_COLUMNS, clean_from_groups, consolidate, remap_sites,
                                         resolved_merger_rules, typed_ledger_rows)
from ledgerline.sources.tables import write_table
from ledgerline.streaming.keyed_table import KeyedTable

MONTH = ("year", "month")


def ledger_group_updates(rows: DataFrame, mergers: DataFrame,
                         resolved: DataFrame | None = None) -> DataFrame:
    """Streaming running sums per ledger group (use with output mode ``update``)."""
    return consolidate(remap_sites(typed_ledger_rows(rows), mergers, resolved))


def start_ledger_stream(rows: DataFrame, mergers: DataFrame, table_path: str,
                        checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream. Progress and state live in ``checkpoint_path``, so a restart resumes
    after the last committed batch; ``available_now`` processes what has arrived and stops.

    The merger chains are resolved once per start into a small table beside the checkpoint, so
    micro-batches join with a scan of it instead of resolving the chains again each time.
    """
    resolved = write_table(resolved_merger_rules(mergers), f"{checkpoint_path}_merger_rules")
    updates = ledger_group_updates(rows, mergers, resolved)
    clean = _clean_table(rows.sparkSession, table_path, updates.schema)
    clean.create()

    def update(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        clean.upsert(batch, merge=_merged)
        batch.unpersist()

    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(update))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _merged(clean: DataFrame, groups: DataFrame) -> DataFrame:
    """Clean ledger rows after ``groups`` got new sums."""
    # The old rows come first, as the result gets their session. That of a stream's batch has no adaptive
    # execution, and so would write a file for each task and month.
    old = clean.select(*groups.columns, F.lit(1).alias("age"))
    return clean_from_groups(old.unionByName(groups.withColumn("age", F.lit(0))), "age")


def _clean_table(spark: SparkSession, table_path: str, groups_schema) -> KeyedTable:
    groups = spark.createDataFrame([], groups_schema).withColumn("age", F.lit(0))
    return KeyedTable(spark, f"{table_path}/clean", clean_from_groups(groups, "age").schema, MONTH)


def current_ledger(spark: SparkSession, table_path: str, groups_schema) -> DataFrame:
    """The clean ledger table as of the last committed batch."""
    return _clean_table(spark, table_path, groups_schema).read().select(*LEDGER_COLUMNS)
