"""Replay a stored extract through a streaming job as successive batches of files.

This uses historical data to show how a job will behave against a live input directory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymart.parallel import get_parallelism
from tallymart.sources.csv import stream_csv
from tallymart.sources.records import write_raw_records
from tallymart.workspace import ScratchFolder

NUM_DELIVERIES = 3

# Each micro-batch reads all available files; smaller batches would only repeat downstream merges.
INBOX_OPTIONS = {"recursiveFileLookup": "true"}


class Feed:
    """Files staged in the shared directory, and a ``stream`` that reads those delivered so far."""

    def __init__(
        self,
        spark: SparkSession,
        num_batches: int,
        read_stream: Callable[[str], DataFrame],
    ) -> None:
        self.folder = ScratchFolder(spark, "feed")
        self.waiting, self.inbox = self.folder / "waiting", self.folder / "inbox"
        self.inbox.make_folder()
        self.stream = read_stream(self.inbox.path)
        self.deliveries_left = num_batches

    @classmethod
    def of_rows(cls, df: DataFrame, num_batches: int = NUM_DELIVERIES) -> Feed:
        """Distribute rows round-robin across batches of Parquet files.

        This separates adjacent rows, so rows arrive out of order and duplicates span batches.
        """
        reader = df.sparkSession.readStream.options(**INBOX_OPTIONS).schema(df.schema)
        feed = cls(df.sparkSession, num_batches, reader.parquet)
        batched_df = df.withColumn(
            "delivery", F.monotonically_increasing_id() % num_batches
        )
        batched_df.write.parquet(feed.waiting.path, partitionBy="delivery")
        return feed

    @classmethod
    def of_records(
        cls,
        records_df: DataFrame,
        schema: Mapping[str, str],
        num_batches: int = NUM_DELIVERIES,
    ) -> Feed:
        """Split a table of raw CSV records into batches of CSV files, in record order."""
        spark = records_df.sparkSession

        def read_stream(path: str) -> DataFrame:
            return stream_csv(spark, path, schema, INBOX_OPTIONS, check_headers=False)

        feed = cls(spark, num_batches, read_stream)
        num_files = max(num_batches, get_parallelism(spark))
        write_raw_records(records_df, list(schema), feed.waiting.path, num_files)
        return feed

    def deliver(self) -> None:
        """Move the next batch into the input directory. Each file appears atomically."""
        staged_names = self.waiting.names()
        for name in staged_names[: math.ceil(len(staged_names) / self.deliveries_left)]:
            (self.waiting / name).move_to(self.inbox / name)
        self.deliveries_left -= 1


def replay(
    feeds: Collection[Feed], start_query: Callable[[str], StreamingQuery]
) -> None:
    """Deliver each batch, then call ``start_query`` and wait for the query to terminate.

    All runs share one new checkpoint directory, so each resumes where the previous one stopped.
    The checkpoint and the feeds' files are deleted at the end.
    """
    spark = next(iter(feeds)).stream.sparkSession
    with ScratchFolder(spark, "stream") as checkpoint, ExitStack() as stack:
        for feed in feeds:
            stack.enter_context(feed.folder)
        while pending_feeds := [feed for feed in feeds if feed.deliveries_left]:
            for feed in pending_feeds:
                feed.deliver()
            start_query(checkpoint.path).awaitTermination()
