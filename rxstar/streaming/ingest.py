"""The sale insert path as a stream: submissions are ingested batch by batch as they arrive.

Each micro-batch is judged against the stored sales plus everything accepted in earlier
batches, so ranks, order numbers and uniqueness follow seq across batches exactly as in
one batch run over the whole table (given that batches arrive in seq order). There is no
lateness cut-off: a sale dated long before its arrival is accepted like any other.

Exactly-once: batch b writes only to its own folder `ledger/batch=b`, overwriting it, and
reads only folders of batches before b. A replayed batch therefore rewrites the same rows,
and a restart from the checkpoint resumes at the first uncommitted batch.

A batch reads little of the history: the stored sales are counted once a run, each
batch leaves running totals for the next, and order numbers and seqs are looked up only in the
range that the batch spans, so Parquet statistics skip the files of other times.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstar.functions.columns import MONEY_SUM
from rxstar.operators import ingest
from rxstar.sources.storage import read_if_exists
from rxstar.sources.tables import write_table

LEDGER_COLUMNS = [
    "seq", "accepted", "reasons", "received_at", "submitted_by", "_sequence", "_new_id",
    *ingest.INGEST_COLUMNS, "delivery_date", "po_number", "campaign_id", "promotion_code", "territory", "region", "notes",
]


class SaleIngestStream:
    """foreachBatch handler applying the insert path to each micro-batch of submissions."""

    def __init__(self, products: DataFrame, pharmacies: DataFrame, sales: DataFrame, out: str):
        self.products = products
        self.pharmacies = pharmacies
        self.sales = sales
        self.out = out
        self.ledger = f"{out}/ledger"

    @cached_property
    def stored(self) -> tuple[int, int]:
        """How many sales are stored and their largest id."""
        return tuple(self.sales.agg(F.count(F.lit(1)), F.coalesce(F.max("id"), F.lit(0))).first())

    def totals_before(self, spark: SparkSession, batch_id: int) -> tuple[int, int]:
        """How many sales the batches before `batch_id` accepted and their largest id."""
        if batch_id == 0:
            return 0, 0
        return tuple(spark.read.parquet(f"{self.out}/totals/batch={batch_id - 1}").select("accepted", "max_id").first())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = ingest.distinct_submissions(batch)
        number = F.nullif("order_number", F.lit(""))
        first_seq, last_seq, first_number, last_number = fresh.agg(F.min("seq"), F.max("seq"), F.min(number), F.max(number)).first()
        in_span = F.col("order_number").between(F.lit(first_number), F.lit(last_number))
        taken = self.sales.filter(in_span).select("order_number")
        prior = read_if_exists(spark, self.ledger)
        if prior is not None:
            prior = prior.filter(F.col("batch") < batch_id)
            fresh = fresh.join(prior.filter(F.col("seq").between(first_seq, last_seq)).select("seq"), "seq", "left_anti")
            taken = taken.unionByName(prior.filter(F.col("accepted") & in_span).select("order_number"))
        stored, stored_max = self.stored
        accepted, accepted_max = self.totals_before(spark, batch_id)
        base = spark.range(1).select(
            F.lit(stored + accepted).cast("bigint").alias("_base"), F.lit(max(stored_max, accepted_max)).cast("bigint").alias("_max_id")
        )
        evaluated = ingest.evaluate_submissions(fresh, self.products, self.pharmacies, taken)
        numbered = ingest.settle_numbers(evaluated, base)
        rows = numbered.withColumn("_new_id", F.when(F.col("accepted"), F.col("_max_id") + F.col("_rank")))
        write_table(rows.select(*LEDGER_COLUMNS), f"{self.ledger}/batch={batch_id}")
        written = spark.read.parquet(f"{self.ledger}/batch={batch_id}")
        write_table(as_sales(written.filter("accepted")), f"{self.out}/sale_records_appended/batch={batch_id}")
        # The batch's contribution to revenue per sale day, kept beside the ledger so the
        # daily totals are current after every batch, late sales included.
        write_table(daily_partials(written), f"{self.out}/daily/batch={batch_id}")
        totals = written.filter("accepted").agg(
            (F.count(F.lit(1)) + accepted).alias("accepted"), F.greatest(F.max("_new_id"), F.lit(accepted_max)).cast("bigint").alias("max_id")
        )
        write_table(totals, f"{self.out}/totals/batch={batch_id}")


def run_ingest_stream(
    spark: SparkSession, submissions: DataFrame, products: DataFrame, pharmacies: DataFrame, sales: DataFrame,
    out: str, checkpoint: str,
) -> None:
    """Consume every available submission (trigger availableNow) and stop."""
    handler = SaleIngestStream(products, pharmacies, sales, out)
    query = (
        submissions.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_stream_result(spark: SparkSession, out: str) -> DataFrame:
    """The per-seq result of everything the stream has ingested so far."""
    ledger = spark.read.parquet(f"{out}/ledger")
    return ledger.select("seq", "accepted", "reasons", *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in ingest.INGEST_COLUMNS])


def as_sales(accepted: DataFrame) -> DataFrame:
    """Accepted ledger rows as rows of the sales table, with their `seq`."""
    # A ledger row's id is already final: its own id serves as the largest one, with rank 0 after it.
    return ingest.accepted_sales(accepted.withColumns({"_max_id": F.col("_new_id"), "_rank": F.lit(0).cast("bigint")}))


def appended_sales(spark: SparkSession, out: str) -> DataFrame:
    """The sales that the stream added to the sales table, each seq exactly once."""
    return spark.read.parquet(f"{out}/sale_records_appended").drop("batch")


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Rejected submissions with their reasons."""
    return spark.read.parquet(f"{out}/ledger").filter(~F.col("accepted")).select("seq", "received_at", "submitted_by", "reasons")


def daily_partials(ledger_rows: DataFrame) -> DataFrame:
    """Revenue and orders per sale day of the accepted rows of one batch."""
    return ledger_rows.filter("accepted").groupBy(F.to_date("sale_date").alias("sale_day")).agg(
        F.sum("final_amount").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Revenue and order count per sale day of the accepted submissions, late ones included.

    The per-batch partials are summed; each batch's partial is rewritten, never added
    twice, when the batch is replayed.
    """
    partials = spark.read.parquet(f"{out}/daily")
    return partials.groupBy("sale_day").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )
