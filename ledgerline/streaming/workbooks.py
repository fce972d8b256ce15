"""The clean ledger kept current while ledger workbooks arrive.

The accumulated extract is the starting point. A workbook takes the place of the extract's rows
for every site and year that it holds; rows of several workbooks for one site-year add up, as in
the batch upsert. So neither the order of arrival nor the size of a micro-batch matters.

Each micro-batch stores the rows that it read in a folder of its own, then rebuilds the parts of
the clean table they belong to from stored rows alone, of these parts. A batch that stopped at any
point can simply run again, and until it is through readers see the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators.ingest import ledger_rows
from ledgerline.operators.ledger import (clean_from_groups, consolidate, remap_sites,
                                         resolved_merger_rules, typed_ledger_rows)
from ledgerline.sources.tables import write_table
from ledgerline.streaming.keyed_table import KeyedTable, in_parts, part_names

#: The tables are cut by year and by a hash of the site. A workbook rewrites only its own parts.
SITE_PARTS = 64
PARTS = ("year", "site_part")
CLEAN_SCHEMA = ("site string, year int, month int, period date, code string, label string, "
                "plan decimal(18,4), actual decimal(18,4)")


def _clean_table(spark: SparkSession, table_path: str) -> KeyedTable:
    schema = StructType.fromDDL(f"{CLEAN_SCHEMA}, site_part int")
    return KeyedTable(spark, f"{table_path}/clean", schema, PARTS)


def _with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("site_part", F.pmod(F.hash("site"), F.lit(SITE_PARTS)))


def _clean(rows: DataFrame) -> DataFrame:
    """The clean ledger of ``rows``, and for each part a row without a code. It makes sure that a
    part which lost all its ledger lines is written too."""
    return _with_part(clean_from_groups(consolidate(rows))).unionByName(
        rows.select(*PARTS).distinct(), allowMissingColumns=True)


def start_workbook_stream(sheet_rows: DataFrame, extract: DataFrame, mergers: DataFrame,
                          sites: DataFrame, table_path: str, checkpoint_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the clean ledger at ``table_path`` up to date while workbooks arrive.

    ``sheet_rows`` is a stream of sheet grids (``source``, ``sheet``, ``row_no``, ``cells``) in
    which all rows of a workbook arrive together, once. Files that aren't ledger workbooks are
    passed over. The first micro-batch builds the table from ``extract``, which stays fixed, as do
    the merger rules and the sites.
    """
    rules = write_table(resolved_merger_rules(mergers), f"{checkpoint_path}_merger_rules")
    arrived_path = f"{table_path}/arrived"
    clean = _clean_table(extract.sparkSession, table_path)
    clean.create()

    def keep(rows: DataFrame, path: str) -> DataFrame:
        own = rows.withColumn("own_site", F.col("site"))
        return write_table(_with_part(remap_sites(own, mergers, rules)), path, PARTS)

    old_rows = typed_ledger_rows(extract)

    def update(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            first = _clean(keep(old_rows, f"{table_path}/extract"))
            clean.replace(first, part_names(first, PARTS))
        files = batch.select(F.col("source").alias("path")).distinct()
        fresh = keep(ledger_rows(batch, files, sites).select(*old_rows.columns),
                     f"{arrived_path}/batch={batch_id}")
        spark, schema = batch.sparkSession, fresh.schema
        names = part_names(fresh, PARTS)
        if not names:
            return
        new, old = (in_parts(spark.read.schema(schema).parquet(path), PARTS, names).select(*schema.names)
                    for path in (arrived_path, f"{table_path}/extract"))
        old = old.join(new.select("own_site", "year").distinct(), ["own_site", "year"], "left_anti")
        clean.replace(_clean(old.unionByName(new)), names)

    writer = sheet_rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean ledger table as of the last committed batch."""
    return _clean_table(spark, table_path).read().filter("code IS NOT NULL").drop("site_part")
