"""Jobs that run an operator on a corpus directory and report one row per document or vector.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``embeddings`` (vec_id, embedding, label), each as ``<name>.parquet``. Texts and token ids are
reported as digests, so that two runs can be compared without storing either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.boilerplate import remove_boilerplate
from tallymart.llm.divergence import evaluate_document_quality
from tallymart.llm.jaccard import jaccard_components
from tallymart.llm.mixing import MixResult, assign_cyclic_weights, mix_sources
from tallymart.llm.nn_descent import SearchConfig, find_near_duplicates
from tallymart.llm.quality_classifier import fit_quality_classifier
from tallymart.llm.repeats import remove_repeated_substrings
from tallymart.llm.sentence_pieces import encode_pieces
from tallymart.llm.token_store import TokenStore
from tallymart.llm.toxicity import fit_toxicity_classifier
from tallymart.llm.vocabularies import tokenizer_path
from tallymart.workspace import ScratchFolder

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_components(read_table(spark, data_dir), width=4, threshold=0.85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive or outliers for their language, with metrics."""
    return evaluate_document_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of 200 bytes or more and report per-document statistics."""
    return remove_repeated_substrings(
        read_table(spark, data_dir), min_bytes=200
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a fifth of them out of training.

    Non-toxic labels are used only to estimate the class prior; their documents are treated as
    unlabelled.
    """
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    prior = labels.agg(F.avg(F.expr("int(toxic = 1)"))).first()[0] or 0.0
    model = fit_toxicity_classifier(
        docs, labels.filter("toxic = 1"), docs.filter(~held_out), prior
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding a third of them out of training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_classifier(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each label, group the embeddings with a cosine similarity of 0.98 or more."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_near_duplicates(vectors, SearchConfig(threshold=0.98), within="label")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids, then read it back and summarize each document."""
    store = TokenStore(spark, ScratchFolder(spark, "tokens").path)
    store.write(
        read_table(spark, data_dir),
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into SentencePiece ids and decode it again."""
    model_path = tokenizer_path(SENTENCE_PIECE_MODEL)
    return encode_pieces(
        read_table(spark, data_dir), model_path, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that appear in five or more sources."""
    cleaned = remove_boilerplate(read_table(spark, data_dir))
    return cleaned.select("doc_id", "n_removed_lines", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    mixed = training_mix(read_table(spark, data_dir)).documents
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def training_mix(docs: DataFrame) -> MixResult:
    """Mix sources with cyclic weights 3, 1, 2 to 1.5 times the corpus, in at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False)
    )
