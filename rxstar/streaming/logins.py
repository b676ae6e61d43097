"""Latest successful sign-in per account, maintained from the sign-in log read as a stream.

The running maximum per user lives in Structured Streaming's state store under the
checkpoint, so a restart resumes without losing attempts; a maximum is unchanged by
duplicate lines and by out-of-order arrival. The state holds one row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstar.operators.catalog import handle_kind, user_handles
from rxstar.sources.tables import write_table


def latest_sign_in_stream(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Streaming aggregate: (user_id, last_login) over successful attempts by active users."""
    successes = logins.filter(F.col("succeeded")).select("handle", handle_kind(F.col("handle")).alias("by_email"), "attempted_at")
    handles = user_handles(users).filter(F.col("is_active")).drop("is_active")
    return successes.join(handles, ["handle", "by_email"]).groupBy("user_id").agg(F.max("attempted_at").alias("last_login"))


def run_last_login_stream(spark: SparkSession, logins: DataFrame, users: DataFrame, out: str, checkpoint: str) -> None:
    """Consume the available log (trigger availableNow), keeping `out` equal to the current answer."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out)

    query = (
        latest_sign_in_stream(logins, users)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
