import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallymart.llm import jobs
from tallymart.llm.vocabularies import tokenizer_path
from tallymart.workspace import materialize
from tests.llm.corpus import (
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def test_each_stage_processes_previous_stage_output(spark):
    bodies = {n: generate_text(n, 20_000 if n == 0 else 200) for n in range(40)}
    syndicated_text = generate_text(50, 200)
    records = [
        *(
            (n, f"{body}\nAll rights reserved", "en", f"site {n % 6}")
            for n, body in bodies.items()
        ),
        *((50 + n, syndicated_text, "en", f"site {n}") for n in range(6)),
        *[(60, mutate_text(bodies[3], 1, 1), None, None)] * 2,
        *[
            (None, generate_text(61, 200)),
            (70, generate_text(70, 200).upper()),
            (71, None),
            (72, ""),
        ],
    ]
    docs = with_conflicting_columns(
        documents(spark, records).withColumn("n_chars", F.expr("0L"))
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    assert all(result_df.dtypes == docs.dtypes for result_df in results[:-1])
    _, quality_filtered, without_boilerplate, deduplicated, mixed, encoded = map(
        rows, results
    )

    assert [row[0] for row in quality_filtered] == [
        *range(40),
        *range(50, 56),
        60,
        60,
        None,
    ]
    assert [(row[1], row[4]) for row in without_boilerplate[:40]] == [
        (body, len(body)) for body in bodies.values()
    ]
    assert [row[:2] for row in deduplicated] == [*bodies.items(), (50, syndicated_text)]
    assert set(mixed) <= set(deduplicated) and len(mixed) > len(deduplicated)
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(jobs.SENTENCE_PIECE_MODEL)
    )
    assert [row[:2] for row in encoded] == [
        (row[0], tokenizer.encode(row[1])) for row in mixed
    ]


@pytest.mark.parametrize("size", [0, 2])
def test_pipeline_runs_end_to_end_on_input_directory(spark, tmp_path, size):
    docs = documents(spark, [generate_text(seed, 100) for seed in range(size)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens"]
        and result_df.count() == 1.5 * size
    )
