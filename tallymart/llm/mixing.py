"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated once per allowed epoch. A
document's virtual finish time is its source's cumulative word count through that document, divided
by the source's weight. All queues are merged by finish time and truncated at the budget. Any prefix
of the mix thus follows the weights, and an exhausted source's share is redistributed to the others.

All running totals are range-partitioned, so no source has to fit in a single task.
Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.documents import ROW_KEY, row_key, get_unused_column_name, words
from tallymart.operators.joins import join
from tallymart.operators.sequence import number_rows, add_running_totals
from tallymart.workspace import WorkingTables, materialize


class MixResult(NamedTuple):
    """The result of mixing sources. Sizes are word counts.

    Attributes:
        documents: For every input row its ``doc_id``, ``source``, ``size``, the ``source_size``
            and ``target`` of its source, the ``copies`` in the mix and the words ``taken``.
        schedule: For every copy in the mix its ``doc_id``, ``source``, ``size``, ``epoch``,
            ``finish_time`` and ``mix_end``, the cumulative size of the mix including that copy.
    """

    documents: DataFrame
    schedule: DataFrame

    def rows_of(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the selected documents, once per copy, in schedule order."""
        key_col = get_unused_column_name(docs, "mixed")
        order_col = get_unused_column_name(docs, "place")
        source = F.col("source").cast("string")
        deduplicated = docs.withColumn(
            key_col, F.concat_ws(" ", *row_key(), source)
        ).dropDuplicates([key_col])
        copies = self.schedule.select(F.concat_ws(" ", *ROW_KEY, source), "mix_end")
        return (
            deduplicated.join(copies.toDF(key_col, order_col), key_col)
            .orderBy(order_col)
            .drop(key_col, order_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixResult:
    """Compute how many times each document appears in a mix weighted by ``source``.

    Null is treated as its own source. Documents without words are never selected, long ones are
    never truncated, and ties in finish time are broken by source. Every row is a separate document,
    regardless of its id. Other columns are ignored, and empty input gives empty output. The result
    is deterministic and independent of input partitioning.

    Args:
        weights: ``source`` and ``weight``. A source without a positive weight is excluded, and
            duplicate entries for a source are summed.
        budget: The size of the mix, as a multiple of the size of all documents.
        max_epochs: The maximum number of times a document may appear.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and max_epochs must be at least 1"
        )
    source = F.col("source").cast("string").alias("source")
    size = F.size(words(F.col("text"))).cast("long").alias("size")
    shuffle_key = F.xxhash64(F.lit(seed), *ROW_KEY).alias("shuffled")

    with WorkingTables() as working:
        doc_sizes = working.keep(
            docs.select("doc_id", *row_key(), source, size).select("*", shuffle_key)
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(source).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = working.keep(
            _join_on_source(source_sizes, source_weights.filter("weight > 0"))
        )
        word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sources = working.keep(_allocate_target_sizes(sources, word_budget, max_epochs))

        running_totals = add_running_totals(
            doc_sizes, {"sent": "size"}, ["shuffled", *ROW_KEY], ["source"]
        )
        queued = materialize(_join_on_source(running_totals, sources))
        schedule = materialize(_schedule_documents(queued, word_budget, max_epochs))

    join_keys = ["source", "sent", "size"]
    copy_counts = schedule.groupBy(join_keys).agg(F.count("*").alias("copies"))
    documents = join(
        queued, copy_counts, join_keys, "left", match_nulls=True
    ).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "coalesce(copies, 0) AS copies",
        "coalesce(copies, 0) * size AS taken",
    )
    return MixResult(documents, schedule)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = number_rows(sources, "number", ["source"], start=0)
    weight = F.lit([float(weight) for weight in weights])[
        F.col("number") % len(weights)
    ]
    return numbered.select("source", weight.alias("weight"))


def _join_on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    return join(left, right, ["source"], "left", match_nulls=True)


def _allocate_target_sizes(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``word_budget`` by weight, redistributing what a source cannot supply.

    This is water-filling: for each k, assume the first k sources in exhaustion order are used up
    and split the remaining budget among the others. The actual number of words per unit of weight
    is the maximum over all k.
    """
    supplies = sources.withColumn("supply", F.col("source_size") * max_epochs)
    weighted_sources = supplies.filter("weight IS NOT NULL")
    with_sort_key = weighted_sources.withColumn("haste", F.expr("-supply / weight"))
    running_totals = add_running_totals(
        with_sort_key,
        {"open_supply": "supply", "open_weight": "weight"},
        order=["haste", "source"],
    )
    total_supply = weighted_sources.agg(F.sum("supply")).first()[0] or 0
    remaining = F.col("open_supply") + float(word_budget - total_supply)
    words_per_weight = (
        running_totals.agg(F.max(remaining / F.col("open_weight"))).first()[0] or 0.0
    )
    target = F.least(
        F.col("supply").cast("double"),
        F.coalesce("weight", F.lit(0.0)) * words_per_weight,
    )
    return supplies.withColumn("target", target).drop("supply")


def _schedule_documents(
    queued: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    copies = queued.filter("size > 0 AND weight IS NOT NULL").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    with_finish_time = copies.selectExpr(
        "doc_id",
        *ROW_KEY,
        "source",
        "size",
        "sent",
        "epoch",
        "(epoch * source_size + sent) / weight AS finish_time",
    )
    schedule = add_running_totals(
        with_finish_time, {"mix_end": "size"}, ["finish_time", "source"]
    )
    return schedule.filter(F.col("mix_end") <= word_budget)
