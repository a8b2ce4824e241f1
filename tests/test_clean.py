import contextlib
import datetime as dt
import re
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymart.functions.quoting import literal
from tallymart.operators.clean import (
    CleaningRules,
    clean,
    normalize_dates,
    recode_values,
    rename_columns,
    select_columns,
)
from tests.support import create_df, rows, settings


def test_renames_apply_simultaneously_and_ignore_missing_columns(spark):
    source_df = create_df(spark, "a int, b int", (1, 2))
    renamed_df = rename_columns(source_df, {"a": "b", "b": "c", "z": "y"})
    assert renamed_df.first().asDict() == {"b": 1, "c": 2}


def test_rename_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="several columns"):
        rename_columns(create_df(spark, "a int, b int"), {"a": "b"})


def test_recode_matches_exactly_and_can_change_type(spark):
    flags_df = create_df(
        spark, "n int, flag string", (1, "t"), (2, "f"), (3, "T"), (4, "t "), (5, None)
    )
    recoded_df = recode_values(flags_df, {"flag": {"t": True, "f": False}})
    assert rows(recoded_df) == [(1, True), (2, False), (3, None), (4, None), (5, None)]


def test_recode_accepts_function_or_mapping_with_null_key(spark):
    source_df = create_df(spark, "a string, b string", ("x", None))
    assert rows(recode_values(source_df, {"a": F.upper, "b": {None: "none"}})) == [
        ("X", "none")
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_parses_dates_without_time_zone_conversion(spark, zone):
    expected = {
        "2020-01-01T23:30:00-05:00": dt.date(2020, 1, 1),
        "2011-12-30 12:00:00.25": dt.date(2011, 12, 30),
        "1582-10-10": dt.date(1582, 10, 10),
        "0001-01-01 and more": dt.date(1, 1, 1),
        **dict.fromkeys(
            ["2022-02-30", "0000-01-01", "2022-3-5", " 2022-03-05", "2022", ""]
        ),
    }
    source_df = create_df(
        spark, "text string, day string", *[(text, text) for text in expected]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert dict(rows(normalize_dates(source_df, ["day"]))) == expected


def test_date_parsing_matches_stdlib_on_mutated_strings(spark):
    def parse_with_stdlib(text):
        with contextlib.suppress(ValueError):
            if re.match("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
                return dt.date.fromisoformat(text[:10])
        return None

    date_strings = {"2020-02-29", "0001-10-01"}
    for _ in range(2):
        date_strings |= {
            text[:index] + char + text[index + num_deleted :]
            for text in date_strings
            for index in range(10)
            for char in ["", *"01-+ T\t\x7f\u0661"]
            for num_deleted in (0, 1)
        }
    source_df = spark.createDataFrame(
        pa.table({"text": list(date_strings), "day": list(date_strings)})
    )
    assert dict(rows(normalize_dates(source_df, ["day"]))) == {
        text: parse_with_stdlib(text) for text in date_strings
    }


def test_normalize_dates_supports_custom_formats_and_timestamps(spark):
    source_df = create_df(
        spark, "a string, b timestamp_ntz", ("31/12/2021", "2020-05-06 23:59:59")
    )
    dates_df = normalize_dates(source_df, ["a", "b"], {"a": "dd/MM/yyyy"})
    assert rows(dates_df) == [(dt.date(2021, 12, 31), dt.date(2020, 5, 6))]


def test_strict_date_parsing_allows_nulls_and_reports_invalid_value(spark):
    def parse_strict(*date_strings):
        return normalize_dates(
            create_df(spark, "day string", *date_strings), ["day"], strict=True
        ).collect()

    assert [row.day for row in parse_strict("2020-01-02", None)] == [
        dt.date(2020, 1, 2),
        None,
    ]
    with pytest.raises(PySparkException, match="Unreadable date in day: junk"):
        parse_strict("junk")


def test_select_columns_accepts_numeric_names_and_rejects_missing_columns(spark):
    source_df = create_df(spark, "1 int, a.b int", (1, 2))
    assert rows(select_columns(source_df, ["a.b", 1])) == [(2, 1)]
    with pytest.raises(ValueError, match="absent"):
        select_columns(source_df, ["absent"])


def test_cleaning_rules_apply_sequentially(spark):
    source_df = create_df(
        spark,
        "n int, at string, flag string",
        (1, "2020-01-01 08:00", "t"),
        (2, "2020-01-01 09:00", "f"),
    )
    rules = CleaningRules(
        rename={"at": "day", "flag": "live"},
        recode={"live": {"t": True, "f": False}},
        dates=["day"],
        key=["day"],
        stamp={"batch": 7},
        columns=["batch", "live", "day"],
    )
    assert rows(clean(source_df, rules, "n")) == [(7, False, dt.date(2020, 1, 1))]


def test_literals_round_trip_through_sql(spark):
    values = [None, True, -(2**63), 1e-300, Decimal("1.50"), dt.date(1000, 12, 31)]
    values += ["it's \\ \\u0041 ${spark.master}\r\n\x00 \U0001f31f", ""]
    assert rows(spark.range(1).selectExpr(*map(literal, values))) == [tuple(values)]


def test_mixed_date_formats_are_detected_per_value(spark):
    march_5 = [
        "2022-3-05T23:30-05:00",
        " 2022.03.05 ",
        "20220305",
        "3/5/2022 noon",
        "mar 5, 2022",
    ]
    march_5 += ["March 5 2022", "5 MARCH 2022", "05-Mar-2022", "2022/03/05 \n"]
    invalid_dates = [
        "02/30/2022",
        "2022-03/05",
        "0000-03-05",
        "3/5/22",
        "Marc 5 2022",
        "20220305x",
    ]
    expected = dict.fromkeys(march_5, dt.date(2022, 3, 5)) | dict.fromkeys(
        invalid_dates
    )
    expected["25.3.2022"] = dt.date(2022, 3, 25)
    source_df = create_df(spark, "text string, day string", *zip(expected, expected))
    assert dict(rows(normalize_dates(source_df, ["day"], {"day": "mixed"}))) == expected


def test_date_parsing_uses_first_matching_format(spark):
    source_df = create_df(spark, "day string", "01/02/2020", "2020|03", "April 1 2020")
    dates_df = normalize_dates(
        source_df, ["day"], {"day": ["dd/MM/yyyy", "yyyy|MM", "mixed"]}
    )
    assert rows(dates_df) == [(dt.date(2020, month, 1),) for month in (2, 3, 4)]
