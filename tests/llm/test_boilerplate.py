from tallymart.llm import jobs, jobs_sql
from tallymart.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import sort_rows, query_duckdb, rows


def run_remove_boilerplate(spark, records, **options):
    docs = documents(
        spark, [(doc_id, text, "en", site) for doc_id, text, site in records]
    )
    return rows(
        remove_boilerplate(docs, **options).select("doc_id", "text", "n_removed_lines")
    )


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    records = [
        (1, "notice\nown footer\n\n \nnotice\nbody 1\n", "a"),
        (2, "own footer\nown footer\ntwo sites", "a"),
        (3, "notice\n\n \ntwo sites\nNotice\nnotice\r", "b"),
        (4, "\n \nnotice", "c"),
        (5, "two sites\nnotice", None),
    ]
    assert run_remove_boilerplate(spark, records, min_sites=3) == [
        (1, "own footer\n\n \nbody 1\n", 2),
        (2, "own footer\nown footer\ntwo sites", 0),
        (3, "\n \ntwo sites\nNotice\nnotice\r", 1),
        (4, "\n ", 1),
        (5, "two sites", 1),
    ]


def test_site_threshold_is_exact_with_low_precision_sketch(spark):
    def build_page(site, site_counts):
        return "\n".join(
            f"on {site_count} sites" for site_count in site_counts if site < site_count
        )

    site_counts = [3, *range(280, 320), 900]
    records = [
        (site, build_page(site, site_counts), f"site {site}") for site in range(900)
    ]
    actual = run_remove_boilerplate(spark, records, min_sites=300, sketch_bits=7)
    assert [row[1] for row in actual] == [
        build_page(site, site_counts[:21]) for site in range(900)
    ]


def test_spare_copies_preserves_exact_duplicate_documents(spark):
    records = [
        (1, "story\n\nnotice", "a"),
        (2, "story\n\nnotice", "b"),
        (3, "own\nnotice", "c"),
    ]
    assert [row[1] for row in run_remove_boilerplate(spark, records, min_sites=2)] == [
        "",
        "",
        "own",
    ]
    assert run_remove_boilerplate(spark, records, min_sites=2, spare_copies=True) == [
        (1, "story\n\nnotice", 0),
        (2, "story\n\nnotice", 0),
        (3, "own", 1),
    ]


def test_all_boilerplate_document_is_preserved_only_if_duplicated(spark):
    records = [
        (1, "notice\nstory", "a"),
        (None, "story\nnotice", "b"),
        (None, "story\nnotice", "c"),
    ]
    expected = [(1, "", 2), (None, "story\nnotice", 0), (None, "story\nnotice", 0)]
    assert (
        run_remove_boilerplate(spark, records, min_sites=2, spare_copies=True)
        == expected
    )


def test_handles_null_ids_duplicate_ids_and_long_documents(spark):
    unique_lines = [f"line {n}" for n in range(50_000)]
    records = [(1, "x\nfirst", "a"), (1, "x\nfirst", "a"), (1, "second\nx", "a")]
    records.append((None, "\nx\n".join(unique_lines), "b"))
    expected = [
        (1, "first", 1),
        (1, "first", 1),
        (1, "second", 1),
        (None, "\n".join(unique_lines), 49_999),
    ]
    assert run_remove_boilerplate(spark, records, min_sites=2) == expected


def test_null_id_rows_are_distinguished_by_text(spark):
    # The first two texts have the same 32-bit Murmur3 hash.
    records = [
        (None, "notice\nbody 6943", "a"),
        (None, "story 294252\nend", "a"),
        (1, "notice", "b"),
    ]
    expected = [(1, "", 1), (None, "body 6943", 1), (None, "story 294252\nend", 0)]
    assert run_remove_boilerplate(spark, records, min_sites=2) == expected


def test_edge_case_texts_and_extra_columns_pass_through(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, None, None, None)])
    )
    assert rows(remove_boilerplate(docs)) == sort_rows((*row, 0) for row in rows(docs))


def test_empty_input_returns_no_rows(spark):
    assert run_remove_boilerplate(spark, []) == []


def test_job_matches_reference_sql(spark, medium_dir):
    actual = rows(jobs.texts_without_boilerplate(spark, medium_dir))
    assert actual == query_duckdb(medium_dir, jobs_sql.TEXTS_WITHOUT_BOILERPLATE)
    assert any(row[1] for row in actual)
