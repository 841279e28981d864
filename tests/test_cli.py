import csv
from pathlib import Path

import pytest

from cardmill import cli
from cardmill.plans.catalog import JOBS
from cardmill.plans.scraping import default_search_cheapest
from tests.support import make_fetch_row, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def invoke_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return invoke_cli


@pytest.fixture
def shop_dir(spark, tmp_path):
    def make_page(page_no, listings):
        cards = "".join(
            f"<li class=s-item><p class=s-item__title>{name}</p><p class=s-item__price>{price}"
            for name, price in listings
        )
        html = f"<html lang=de><ul>{cards}</ul><a class=pagination__next>"
        return make_fetch_row(
            page_no, page_no, html=html, ship_to="Germany", category_path=["Tablets"]
        )

    pages = [
        make_page(1, [("Slate 1", "$5"), ("Cable", "$9")]),
        make_page(2, [("SLATE 2", "$1,200.00")]),
        make_page(3, [("Slate 3", "$7")]),
    ]
    return write_tables(tmp_path / "in", listing_pages=pages)


def test_search_applies_all_options_and_reuses_dataset(run, shop_dir, tmp_path):
    search_args = [
        "search",
        "--data",
        shop_dir,
        "--store",
        tmp_path / "store",
        "--query",
        "slate",
        "--pages",
        2,
    ]
    search_args += [
        "--lang",
        "de-DE",
        "--country",
        "Germany",
        "--category",
        "Tablets",
        "--price-order",
        "Price: highest first",
    ]
    search_args += ["--ram", "--screen-size", "--cpu", "--condition"]

    def read_sheet_rows(sheet_dir):
        return [
            row
            for file in sorted(Path(sheet_dir).rglob("*.csv"))
            for row in csv.reader(file.read_text().splitlines())
        ]

    expected = [["SLATE 2", "$1", *["N/A"] * 5], ["Slate 1", "$5", *["N/A"] * 5]]
    sheet_dir = run(*search_args)
    assert read_sheet_rows(sheet_dir) == expected
    assert run(*search_args, "--query", "cable") == sheet_dir
    assert read_sheet_rows(run(*search_args, "--new-table")) == expected
    assert read_sheet_rows(sheet_dir) == [*expected, ["Cable", "$9", *["N/A"] * 5]]


def test_run_passes_arguments_and_writes_result(spark, run, shop_dir, tmp_path):
    run(
        "run",
        "filter_ship_to",
        "--data",
        shop_dir,
        "--arguments",
        '{"country": "Germany"}',
        "--result",
        tmp_path / "out",
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    with pytest.raises(SystemExit, match="out_dir"):
        run("run", "filter_ship_to", "--data", shop_dir, "--out", tmp_path)


def test_jobs_command_lists_all_jobs(run):
    assert [line.partition(": ")[0] for line in run("jobs").splitlines()] == list(JOBS)


@pytest.mark.parametrize(
    "options",
    [{"lang": "en-en"}, {"ram": [8, 2]}, {"ram": [None]}, {"price_order": "cheap"}],
)
def test_options_are_validated_before_reading_data(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        default_search_cheapest(None, "/no/such/folder", **options)
