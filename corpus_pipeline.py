"""Transform raw documents into token IDs for a training mix.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Each result is materialized as Parquet in the shared folder and read back, so executor loss never
triggers recomputation of earlier stages.

Edge cases: null and empty texts fail the quality rules, and long texts are never truncated.
Near-duplicate removal also drops rows with a null ID and keeps only one row per ID. Null languages
and sources are allowed, extra columns pass through up to the last stage regardless of their names,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.quoting import quote_identifiers
from tallymart.llm import jobs
from tallymart.llm.boilerplate import remove_boilerplate
from tallymart.llm.divergence import filter_by_quality
from tallymart.llm.documents import get_unused_column_name
from tallymart.llm.jaccard import drop_near_duplicates
from tallymart.llm.sentence_pieces import encode_pieces
from tallymart.llm.vocabularies import tokenizer_path
from tallymart.workspace import WorkingTables, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or atypical for their language."""
    return filter_by_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate lines, leaving full copies for the next stage to deduplicate."""
    count_column = get_unused_column_name(docs, "removed")
    cleaned_df = remove_boilerplate(docs, spare_copies=True, count_column=count_column)
    n_chars = F.length("text").cast("long")
    return cleaned_df.withColumn("n_chars", n_chars).select(
        quote_identifiers(docs.columns)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, 0.8 Jaccard threshold)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the training mix weights, emitting each zero, one or two times."""
    return jobs.training_mix(docs).rows_of(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the SentencePiece ``ids`` and ``n_tokens`` for each row of the mix."""
    encoded_df = encode_pieces(docs, tokenizer_path(jobs.SENTENCE_PIECE_MODEL))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus folder."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir)
    with WorkingTables() as working_tables:
        for _, stage in intermediate_stages:
            docs = working_tables.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
