"""The landing zone that streaming queries read from."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.session import configure
from tiffin.sources.feeds import FEED_SCHEMAS
from tiffin.storage import Layer


@dataclass(frozen=True)
class LandingZone:
    """A streaming source for Parquet files arriving under ``<folder>/<feed>/``.

    Write each poll's files to a temporary location, then move them in as one subfolder so that a micro-batch
    never reads a partial poll.

    Attributes:
        spark: Session that runs the streaming queries.
        folder: Root folder with one subfolder per feed.
        interval: Trigger interval, such as ``"1 minute"``. If unset, a query processes all available
            files and then stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def read(self, feed: str) -> DataFrame:
        """Read a feed as a streaming DataFrame with its declared schema."""
        reader = (
            configure(self.spark)
            .readStream.schema(FEED_SCHEMAS[feed])
            .option("recursiveFileLookup", True)
        )
        return reader.parquet(f"{self.folder}/{feed}")

    def follow(
        self,
        stream_df: DataFrame,
        checkpoint_name: str,
        layer: Layer,
        write_batch: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of new or updated rows to ``write_batch``.

        On restart, Spark resumes from ``checkpoint_name`` and replays any unfinished micro-batch, so
        ``write_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _batch_id: write_batch(batch_df)
            )
            .outputMode("update")
            .option(
                "checkpointLocation", layer.folder.path(f"streams/{checkpoint_name}")
            )
            .trigger(**trigger)
            .start()
        )
