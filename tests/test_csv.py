"""Tests for reading, landing and exporting CSV. The malformed records are synthetic."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tallymart.functions.text import MISSING_TOKENS
from tallymart.sinks.files import export_csv, read_export
from tallymart.sources.csv import HeaderError, read_csv, stream_csv
from tallymart.sources.ingest import MissingSourceError, Source, read_sources
from tallymart.sources.positions import POSITION
from tallymart.sources.records import write_raw_records, summarize_line_breaks
from tests.odd_extracts import EDGE_CASE_STRINGS
from tests.support import create_df, get_physical_plan, rows, settings

COLUMNS = {"id": "bigint", "name": "string", "score": "double"}

DIRTY_CSV = '''id,name,score
1,"Beta, ""Two""",7.5

2,too wide,1,extra
3,empty extra field,1,
   
4,short
5,N/A,12k
6,5" disk,1e1
'''


def write(path, text):
    path.write_bytes(text.encode())
    return str(path)


def collect_in_file_order(df):
    return [tuple(row) for row in df.orderBy(POSITION).drop(POSITION).collect()]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_drops_records_with_extra_fields_and_pads_missing_fields(
    spark, tmp_path, multiline, line_end
):
    path = write(tmp_path / "dirty.csv", DIRTY_CSV.replace("\n", line_end))
    assert collect_in_file_order(read_csv(spark, path, COLUMNS, multiline)) == [
        (1, 'Beta, "Two"', 7.5),
        (4, "short", None),
        (5, None, None),
        (6, '5" disk', 10.0),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_column_pruning_does_not_change_row_count(spark, tmp_path, multiline):
    valid_df = read_csv(
        spark, write(tmp_path / "dirty.csv", DIRTY_CSV), COLUMNS, multiline
    )
    assert valid_df.count() == len(valid_df.select("score").collect()) == 4


def test_quoted_and_unquoted_missing_tokens_parse_as_null(spark, tmp_path):
    lines = ["a,b", *[f'{token},"{token}"' for token in MISSING_TOKENS], " NA,na"]
    result_df = read_csv(spark, write(tmp_path / "gaps.csv", "\n".join(lines)))
    assert collect_in_file_order(result_df) == [(None, None)] * len(MISSING_TOKENS) + [
        (" NA", "na")
    ]


def test_infers_types_from_valid_records_unless_specified(spark, tmp_path):
    text = f"gappy,huge,word,blank,pinned\n1,1,1,,1\n,{'9' * 19},1d,NA,x\nx,x,x,x,x,too wide\n"
    result_df = read_csv(spark, write(tmp_path / "typed.csv", text), {"pinned": "int"})
    dtypes = [dtype for _, dtype in result_df.drop(POSITION).dtypes]
    assert dtypes == ["bigint", "double", "string", "double", "int"]


def test_read_csv_matches_stdlib_on_large_dirty_file(spark, tmp_path):
    rng = random.Random(5)
    records = [
        [
            f"r{n}",
            *["".join(rng.choices('a\0 ,"\\\n', k=8)) for _ in range(rng.randrange(5))],
        ]
        for n in range(100_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([list("abc"), *records])
    path = write(tmp_path / "large.csv", buffer.getvalue())
    expected = [(*record, None, None)[:3] for record in records if len(record) <= 3]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "60000"}):
        assert (
            collect_in_file_order(read_csv(spark, path, dict.fromkeys("abc", "string")))
            == expected
        )


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        ('1,"a\rb",2', (1, "a\rb", 2.0)),
        ('1,"a\r\nb",2', (1, "a\r\nb", 2.0)),
        ("\t", (None,) * 3),
    ],
)
def test_control_characters_are_treated_as_data(spark, tmp_path, record, expected):
    path = write(tmp_path / "controls.csv", f"id,name,score\n{record}\n")
    assert collect_in_file_order(read_csv(spark, path, COLUMNS)) == [expected]


@pytest.fixture(params=["multiline", "lines", "stream"])
def read_text(request, spark, tmp_path):
    """For each reader, return a function that parses CSV text into sorted rows of three strings."""

    def read(text):
        (tmp_path / "inbox").mkdir()
        path = write(tmp_path / "inbox" / "a.csv", text)
        columns = dict.fromkeys("abc", "string")
        if request.param != "stream":
            return rows(
                read_csv(spark, path, columns, request.param == "multiline").drop(
                    POSITION
                )
            )
        writer = stream_csv(spark, str(tmp_path / "inbox"), columns).writeStream
        writer = writer.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/state"
        )
        writer.start(f"{tmp_path}/rows").awaitTermination()
        return rows(spark.read.parquet(f"{tmp_path}/rows"))

    read.by_line = request.param == "lines"
    return read


@pytest.mark.parametrize(
    "text",
    [
        'a,b,c\r\n1,2,3\nx,y,"z"\n',
        'a,b,c\n1,2,3\r\n\r\nx,y,"z"\r\n',
        "\na,b,c\n1,2,3\nx,y,z",
        f"a,b,c\n{',' * 21_000}\n1,2,3\nx,y,z\n",
    ],
    ids=["CRLF header", "CRLF records", "blank first line", "very wide record"],
)
def test_all_readers_return_same_rows(read_text, text):
    assert read_text(text) == [("1", "2", "3"), ("x", "y", "z")]


def test_unescaped_quotes_are_read_literally(read_text):
    text = 'a,b,c\n"Zelpa, complete" 7" disc,12" disc,"say ""hi"""!\n1,"2" ,3\n'
    row_with_quotes = ('Zelpa, complete 7" disc', '12" disc', 'say "hi"!')
    assert read_text(text) == [("1", "2 ", "3"), row_with_quotes]


def test_quoted_line_breaks_are_preserved_or_rejected(read_text):
    text = 'a,b,c\r\n1,"x\r\ny","z\r"\r\n'
    if read_text.by_line:
        with pytest.raises(Exception, match="unclosed quote"):
            read_text(text)
    else:
        assert read_text(text) == [("1", "x\r\ny", "z\r")]


@pytest.mark.parametrize("header_end", ["\r", "\n"])
def test_cr_line_endings_are_accepted_only_in_line_mode(read_text, header_end):
    text = f"a,b,c{header_end}1,2,3\rx,y,z\r"
    if read_text.by_line:
        assert read_text(text) == [("1", "2", "3"), ("x", "y", "z")]
    else:
        with pytest.raises(Exception, match="lone CR|stray line end|FAILED_READ_FILE"):
            read_text(text)


@pytest.mark.parametrize(
    "records", ['1,"2,3\n4,5,6', '1,2,"3\n4,5,6', '1,"2,3\n4,5,6\n7,"8,9']
)
def test_rejects_unclosed_quotes(read_text, records):
    with pytest.raises(Exception, match="unclosed quote"):
        read_text(f"a,b,c\n{records}\n")


def test_rejects_mismatched_header(read_text):
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_text("a,b,d\n1,2,3\n")


def test_boolean_inference_is_opt_in(spark, tmp_path):
    path = write(
        tmp_path / "flags.csv", "flag,padded,gaps\nTRUE,true,\nfalse,true ,\nNA,true,\n"
    )
    assert collect_in_file_order(read_csv(spark, path))[0] == ("TRUE", "true", None)
    inferred_df = read_csv(spark, path, infer_flags=True)
    assert collect_in_file_order(inferred_df) == [
        (True, "true", None),
        (False, "true ", None),
        (None, "true", None),
    ]


def test_line_breaks_are_counted_in_one_aggregate(spark):
    records_df = create_df(
        spark, "record string", '"a\rb"', '"a\r\nb\nc"', "\t", " ", "plain"
    )
    summary_df = summarize_line_breaks(records_df)
    assert "Window" not in get_physical_plan(summary_df) and rows(summary_df) == [
        (5, 2, 3, 1)
    ]


def test_row_positions_are_ordered_by_file_name_and_split_not_size(spark, tmp_path):
    for name, ids in (
        ("d-a", range(5)),
        ("d-ab", range(5, 3000)),
        ("d-b", range(3000, 3400)),
    ):
        write(tmp_path / name, "".join(f"{line}\n" for line in ["id", *ids]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        result_df = read_csv(spark, str(tmp_path), {"id": "bigint"}, multiline=False)
        assert collect_in_file_order(result_df) == [(n,) for n in range(3400)]


def test_rejects_inconsistent_headers_across_files(spark, tmp_path):
    write(tmp_path / "sound.csv", 'id,name,score\n1,"x\ny",2\n')
    write(tmp_path / "swapped.csv", "name,id,score\nx,1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), COLUMNS).collect()


def test_resolves_columns_by_name_and_preserves_extra_columns(spark, tmp_path):
    path = write(tmp_path / "wider.csv", ',score,name,id,extra\n0,2,"x\ny",1,0.5\n')
    result_df = read_csv(spark, path, COLUMNS).drop(POSITION)
    assert result_df.first().asDict() == {
        "_c0": 0,
        "score": 2,
        "name": "x\ny",
        "id": 1,
        "extra": 0.5,
    }


@pytest.mark.parametrize("text", ["", "id,name\n1,x\n"])
def test_rejects_empty_file_or_missing_column(spark, tmp_path, text):
    with pytest.raises(HeaderError):
        read_csv(spark, write(tmp_path / "lacking.csv", text), COLUMNS)


def test_read_sources_skips_only_missing_optional_sources(spark, tmp_path, caplog):
    existing_path = write(tmp_path / "dirty.csv", DIRTY_CSV)
    missing_path = str(tmp_path / "absent")
    sources = {
        "titles": Source(existing_path),
        "reviews": Source(missing_path, optional=True),
    }
    assert list(read_sources(spark, sources)) == ["titles"]
    assert "reviews" in caplog.text
    with pytest.raises(MissingSourceError, match="reviews"):
        read_sources(spark, {"reviews": Source(missing_path)})
    with pytest.raises(Py4JJavaError):
        read_sources(
            spark, {"unreadable": Source(existing_path, "parquet", optional=True)}
        )


def test_write_raw_records_preserves_content_and_order(spark, tmp_path):
    records = ["", '1,"a\nb"', "  ", *[f"{n},x\\" for n in range(40)]]
    numbered_records = [(n * 2**33 - 50, record) for n, record in enumerate(records)]
    source_df = create_df(
        spark, "record_no bigint, record string", *numbered_records[::-1]
    )
    write_raw_records(source_df, ["id", "name"], str(tmp_path / "landed"), files=4)
    file_contents = [
        path.read_text() for path in sorted((tmp_path / "landed").glob("part-*"))
    ]
    assert len(file_contents) == 4 and all(
        text.startswith("id,name\n") for text in file_contents
    )
    assert (
        "".join(text.removeprefix("id,name\n") for text in file_contents)
        == "\n".join(records) + "\n"
    )


def test_multi_file_export_round_trips(spark, tmp_path):
    rng = random.Random(9)
    random_strings = [
        "".join(rng.choices('a ,"\\\n\r\t#\x00﻿', k=n % 5)) for n in range(1500)
    ]
    strings = [None, *EDGE_CASE_STRINGS, *random_strings]
    input_rows = [(text, n, text) for n, text in enumerate(strings)] + [
        (None, None, None)
    ]
    source_df = create_df(spark, "first string, n int, last string", *input_rows[::-1])
    export_dir = tmp_path / "export"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_csv(source_df, str(export_dir), ["n"])
    assert len(list(export_dir.glob("part-*"))) > 1
    numbered_rows = rows(read_export(spark, str(export_dir), source_df.schema, "no"))
    assert numbered_rows == [
        (row_number, *row) for row_number, row in enumerate(input_rows, start=1)
    ]


def test_export_fails_if_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_csv(spark.range(1), str(tmp_path), ["id"])
