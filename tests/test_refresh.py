"""End-to-end refresh tests using hand-written, synthetic CSV files."""

import datetime as dt
import gzip
from dataclasses import replace

import pytest

from tallymart.cli import main
from tallymart.jobs.extracts import CATALOGUE
from tallymart.sinks.catalog import Catalog, Namespace
from tallymart.sinks.database import URL_SETTING
from tests.support import rows

EXTRACTS = {
    "all_anime.csv": '''id,title,status,rating,score,favorites,airing,aired_from,aired_to,load_date
1,Alpha,Finished Airing,G - All Ages,8.5,100,f,1998-04-03,1999-04-24,2022-06-26 10:15:00
2,"Beta, ""Two""",Currently Airing,PG - Children,7.0,20,t,2021-10-01,,2022-06-25 23:59:59
1,Alpha v2,Finished Airing,G - All Ages,8.6,101,f,1998-04-03,1999-04-24,2022-06-24 08:00:00
3,Gamma,Not yet aired,N/A,,0,x,,,
4,Too wide,Finished Airing,G - All Ages,5.0,1,f,,,2022-06-25 00:00:00,extra
5,Short row
6,No stats,Finished Airing,G - All Ages,6.0,2,f,2001-01-01,2001-03-01,2022-06-25 00:00:00
''',
    "anime_stats.csv": """anime_id,watching,completed,on_hold,dropped,plan_to_watch,total,load_date
1,10,50,5,3,32,100,2022-06-28 01:00:00
2,7,0,1,1,11,20,2022-06-28 01:00:00
3,0,0,0,0,9,9,2022-06-28 01:00:00
4,1,1,1,1,1,5,2022-06-28 01:00:00
5,2,2,2,2,2,10,2022-06-28 01:00:00
9,0,1,0,0,0,1,2022-06-28 01:00:00
""",
    "anime_scores.csv": """anime_id,score,votes,percentage,load_date
1,9,10,25.0,2022-06-29 02:00:00
1,10,30,75.0,2022-06-29 02:00:00
1,10,35,80.0,2022-06-29 02:00:00
2,1,4,100.0,2022-06-29 02:00:00
3,11,2,100.0,2022-06-29 02:00:00
4,5,1,100.0,2022-06-29 02:00:00
5,5,,,2022-06-29 02:00:00
6,7,8,100.0,2022-06-29 02:00:00
,5,9,100.0,2022-06-29 02:00:00
""",
}

SHOP_SPEC = """
namespace: shop
sources:
  sales: {path: sales.csv, multiline: false}
  shops: {path: shops.json, format: json}
  reviews: {path: reviews.csv, optional: true}
tables:
  sales: {source: sales, dates: [day], date_patterns: {day: dd.MM.yyyy}}
  shops: {source: shops, namespace: shared, rename: {id: shop}}
  reviews: {source: reviews}
  prices: {pivot: sales, key: [shop, day], label: item, value: price}
  overview: {join: [shops, prices], key: shop, columns: [shop, town, day, jam, tea]}
  rated: {join: [shops, reviews], key: shop}
"""

STOCK_SPEC = """
namespace: stock
sources:
  stock: {path: stock.csv}
tables:
  items: {source: stock, key: [town, item]}
  by_town: {pivot: items, key: town, label: item, value: amount, labels: [tea, jam]}
descriptions:
  by_town: {table: What each town has.}
"""


def prepare_catalogue_spec(data_dir, **overrides):
    for filename, content in EXTRACTS.items():
        if (
            content := overrides.get(filename.removesuffix(".csv"), content)
        ) is not None:
            (data_dir / filename).write_text(content)
    return CATALOGUE.under(str(data_dir))


@pytest.fixture(scope="module")
def catalog(spark):
    return Catalog.private(spark)


@pytest.fixture
def shop(tmp_path):
    (tmp_path / "shop.yml").write_text(SHOP_SPEC)
    (tmp_path / "shops.json").write_text(
        '{"id": 1, "town": "Ayr"}\n{"id": 1, "town": "Ely"}\n'
    )
    sales_lines = [
        "shop,day,item,price",
        "1,02.01.2020,tea,2",
        "1,02.01.2020,tea,3",
        "2,,jam,1",
    ]
    (tmp_path / "sales.csv").write_text("\n".join([*sales_lines, "3,03.01.2020,jam,4"]))
    return tmp_path


def test_cli_refreshes_and_reports_errors(spark, shop, capsys):
    options = ["--spec", str(shop / "shop.yml"), "--warehouse", str(shop / "tables")]
    assert main(["refresh", str(shop), *options]) == 0
    assert "overview" in capsys.readouterr().out
    assert main(["refresh", str(shop / "elsewhere"), *options]) == 1
    assert "Source sales is missing" in capsys.readouterr().err


def test_cli_updates_warehouse_after_full_refresh(spark, tmp_path):
    (tmp_path / "stock.yml").write_text(STOCK_SPEC)
    for subdir, lines in (
        ("export", "Ayr,tea,1\nEly,tea,2"),
        ("delivery", "Ayr,jam,3\nEly,tea,"),
    ):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "stock.csv").write_text(f"town,item,amount\n{lines}\n")
    options = ["--spec", str(tmp_path / "stock.yml")]

    with pytest.raises(SystemExit, match="refresh the warehouse first"):
        main(["update", str(tmp_path / "delivery"), *options])
    assert main(["refresh", str(tmp_path / "export"), *options]) == 0
    assert main(["update", str(tmp_path / "nothing"), *options]) == 1
    assert main(["update", str(tmp_path / "delivery"), *options]) == 0
    assert rows(spark.table("stock.by_town")) == [("Ayr", 1.0, 3.0)]
    assert spark.catalog.getTable("stock.by_town").description == "What each town has."
    assert main(["compact", *options]) == 0
    assert rows(spark.table("stock.by_town")) == [("Ayr", 1.0, 3.0)]
    compacted_table = spark.catalog.getTable("stock.by_town")
    assert (compacted_table.tableType, compacted_table.description) == (
        "MANAGED",
        "What each town has.",
    )


def test_cli_rejects_incremental_update_of_jdbc_database(spark, tmp_path):
    try:
        with pytest.raises(SystemExit, match="a database can only be refreshed"):
            main(
                [
                    "update",
                    str(tmp_path),
                    "--conf",
                    f"{URL_SETTING}=jdbc:derby:memory:unused",
                ]
            )
    finally:
        spark.conf.unset(URL_SETTING)


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "stats_total_check" in capsys.readouterr().out
    assert (
        main(["run", "stats_total_check", small_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
