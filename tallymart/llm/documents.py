"""Column expressions and joins shared by all document operators. Everything runs in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

ROW_KEY = ("key_id", "key_text")

# Word delimiters other than space. Replacing these and splitting is faster than matching WORD.
_OTHER_WHITESPACE = "\t\n\v\f\r"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    normalized = F.coalesce(text, F.lit(""))
    for delimiter in _OTHER_WHITESPACE:
        normalized = F.replace(normalized, F.lit(delimiter), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def lines(text: Column) -> Column:
    """Split text on line feeds."""
    return F.split(text, "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    A plain column used inside a higher-order function may be inlined and recomputed for every
    element, which is quadratic in the length of a text.
    """
    return F.transform(F.array(value), body)[0]


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, a join key that works even with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return [doc_id.alias("key_id"), F.xxhash64("text").alias("key_text")]


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended until it collides with no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to the documents and add or replace columns using ``build_columns``.

    ``build_columns`` receives each document's result row as a struct, or null if there is none.
    ``results`` has at most one row per ``ROW_KEY``. It grows with the corpus, and its arrays are
    far larger in memory than on disk, so it is never broadcast.
    """
    struct_name = get_unused_column_name(docs, "finding")
    result_struct = F.col(struct_name)
    join_condition = [
        key == result_struct[field] for key, field in zip(row_key(), ROW_KEY)
    ]
    joined = docs.join(
        results.select(F.struct("*").alias(struct_name)).hint("merge"),
        join_condition,
        "left",
    )
    return joined.withColumns(build_columns(result_struct)).drop(struct_name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types tasks expect. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row with the smallest text hash."""
    rank_column = get_unused_column_name(docs, "rank")
    window = Window.partitionBy("doc_id").orderBy(F.hash("text"))
    ranked = docs.filter("doc_id IS NOT NULL").withColumn(
        rank_column, F.row_number().over(window)
    )
    return ranked.filter(F.col(rank_column) == 1).drop(rank_column)
