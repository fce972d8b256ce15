"""Payroll streams: monthly totals per entity while extract rows arrive, and the payroll table
while register files arrive.

Totals: distinct people cannot be added up from one arrival to the next, so the table keeps rows one
level down, per (entity, year, month, person), with that person's row count and gross. Each
micro-batch adds up the rows it has read and writes them as one part of its own. It reads and
rewrites nothing older and keeps no state, so its cost depends on what has arrived, not on the size of
the table, however many months the late rows belong to. A batch that runs again after a stop replaces
its own part. The totals are an aggregation over the table, first by person. No entity-month is ever
gathered in one place, so an entity holding a large share of the payroll spreads over many tasks.

Files: each register's sheet rows arrive as one file in a landing folder. The file source
records every file it has read in its checkpoint and the Parquet sink commits each batch through
its own log, so every file is processed exactly once across stops and restarts, and a register
for an earlier month that arrives late is simply one more file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.numeric import AMOUNT, sum_or_zero
from ledgerline.operators.ingest import payroll_cells
from ledgerline.sources.tables import write_table
from ledgerline.sources.workbooks import is_payroll_register, payroll_register_parts

PERSON_MONTH = ("entity", "year", "month", "employee_name")
FILE_STREAM_COLUMNS = ("entity", "year", "month", "employee_id", "employee_name", "position",
                       "gross", "card_salary", "card_bonus", "division", "department", "source",
                       "row_no")


def person_month_updates(rows: DataFrame) -> DataFrame:
    """Row count and gross per person and entity-month of the rows that have arrived."""
    return rows.groupBy(*PERSON_MONTH).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("gross").cast(AMOUNT)).alias("gross"))


def start_month_totals_stream(rows: DataFrame, table_path: str, checkpoint_path: str,
                              available_now: bool = True) -> StreamingQuery:
    """Add the persons of each month to the table at ``table_path`` while rows arrive.

    The table belongs to the progress in ``checkpoint_path``: start both anew, or neither.
    """
    empty = rows.sparkSession.createDataFrame([], person_month_updates(rows).schema)
    (empty.withColumn("batch", F.lit(0)).write.mode("ignore").partitionBy("batch")
     .parquet(table_path))

    def add(batch: DataFrame, batch_id: int) -> None:
        updates = person_month_updates(batch).withColumn("batch", F.lit(batch_id))
        write_table(updates, table_path, ["batch"], replace="partitions")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_month_totals(spark: SparkSession, table_path: str, person_schema) -> DataFrame:
    """Totals per (entity, year, month) as of the last committed batch: rows, gross (0 when
    every gross is NULL) and distinct people."""
    persons = (spark.read.schema(person_schema).parquet(table_path).groupBy(*PERSON_MONTH)
               .agg(F.sum("row_count").alias("row_count"), F.sum("gross").alias("gross")))
    return persons.groupBy("entity", "year", "month").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        sum_or_zero("gross").alias("gross_total"),
        F.count(F.lit(1)).cast("bigint").alias("people"))


def register_rows(sheet_rows: DataFrame) -> DataFrame:
    """Payroll rows from arriving register grid rows (``source``, ``row_no``, ``cells``).

    Acceptance and the entity and period come from each row's ``source`` path, so no listing
    is needed and the step is stateless.
    """
    entity, month, year = payroll_register_parts("source")
    rows = (sheet_rows.filter(is_payroll_register("source"))
            .withColumns({"entity": entity, "year": year, "month": month}))
    return payroll_cells(rows).select(*FILE_STREAM_COLUMNS)


def start_register_stream(sheet_rows: DataFrame, table_path: str, checkpoint_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append accepted register rows to the payroll table at ``table_path``, by year."""
    writer = (register_rows(sheet_rows).writeStream
              .format("parquet")
              .outputMode("append")
              .partitionBy("year")
              .option("checkpointLocation", checkpoint_path)
              .option("path", table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
