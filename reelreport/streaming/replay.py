"""Read Parquet folders as file streams, and replay a stored table as such a stream."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelreport.functions.periods import timestamp_ntz_literal
from reelreport.sources.files import Folder
from reelreport.sources.scratch import new_scratch_path

NUM_DELIVERIES = 3


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, including its subfolders."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


class Replay:
    """A table split into numbered deliveries that are fed to ``stream`` one at a time.

    Each delivery is a folder that can hold many files, so a micro-batch is read in parallel.
    """

    def __init__(self, df: DataFrame, delivery_col: Column):
        spark = df.sparkSession
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        writer = df.withColumn("delivery", delivery_col).write.partitionBy("delivery")
        writer.parquet(self._folder.path_of("waiting"))
        self._folder.make_folder("arrived")
        self.stream = read_parquet_stream(
            spark, self._folder.path_of("arrived"), df.schema
        )

    @classmethod
    def shuffled(
        cls, df: DataFrame, key_col: str, deliveries: int = NUM_DELIVERIES
    ) -> Replay:
        """Hash-partition the rows by ``key_col`` so that they arrive out of order."""
        return cls(df, F.pmod(F.hash(key_col), F.lit(deliveries)))

    @classmethod
    def in_time_order(
        cls, df: DataFrame, time_col: str, deliveries: int = NUM_DELIVERIES
    ) -> Replay:
        """Range-partition the rows by the timestamp ``time_col`` into similar-sized deliveries."""
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        (bounds,) = df.select(
            F.percentile_approx(time_col, quantiles, 100).cast("array<string>")
        ).first()
        exceeds_bound = (
            (F.col(time_col) > timestamp_ntz_literal(bound)).cast("int")
            for bound in (bounds or [])[:-1]
        )
        return cls(df, sum(exceeds_bound, F.lit(0)))

    def deliver(self, delivery_id: int) -> None:
        if self._folder.exists(f"waiting/delivery={delivery_id}"):
            self._folder.rename(
                f"waiting/delivery={delivery_id}", f"arrived/{delivery_id}"
            )


def run_replays(
    start_query: Callable[[], StreamingQuery],
    *replays: Replay,
    deliveries: Iterable[int] = range(NUM_DELIVERIES),
) -> None:
    """Release each delivery in turn, restarting the query and waiting for it to finish."""
    for delivery_id in deliveries:
        for replay in replays:
            replay.deliver(delivery_id)
        start_query().awaitTermination()
