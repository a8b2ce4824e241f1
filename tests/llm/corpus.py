"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "  Leading,  doubled\tand trailing \r\n",
    "no\u00a0break \u2003em\u3000wide\u2028line \x85next\x1funit\x0bfeed",
    "it's they'LL 've <s> </s> <unk> <0x41> <|endoftext|> a  <|endoftext|>b",
    "a▁b ▁▁ ▁",
    "\x00nul\x00 \ufffd \ufeff",
    "日本語のテキスト、絵文字😀👩\u200d👩\u200d👧 ÉCOLE Straße ﬁ ①",
    "e\u0301 0123456789 3.14 $$$ ...---===",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "rank finding finding_ key_id key_text size score count line place site rejected mixed removed "
    "component_id set_id kept ids shard weight common start node vector space content"
).split()


def documents(spark, rows, partitions=3):
    """Build a DataFrame from texts (IDs from 0) or tuples of leading ``DOCUMENT_SCHEMA`` fields."""
    row_tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        {"lang": "en", "source": "web", **dict(zip(DOCUMENT_SCHEMA.names, row))}
        for row in row_tuples
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def read_parquet_rows(data_dir, table_name="documents"):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, stopwords=("the", "of", "and", "to")):
    """Generate ``num_words`` words: about 30% ``stopwords`` and the rest random letters."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(stopwords)
        return "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8)))

    return " ".join(generate_word() for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def smallest_reachable(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
