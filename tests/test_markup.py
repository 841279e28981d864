from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, when

from cardmill.operators.markup import WHOLE_PAGE, Page, TagCache, parse_selector
from cardmill.operators.parsing import parse_pages
from cardmill.operators.records import (
    Field,
    build_record_extractors,
    extract_card_records,
)
from cardmill.operators.search import with_page_language
from cardmill.plans.extraction import (
    html_to_text,
    listing_records,
    select_custom_fields,
)
from cardmill.plans.scraping import scrape_to_sheet, scrape_with_fallback
from tests import brute_force
from tests.support import make_fetch_row, create_table_df, write_tables

FRAGMENTS = [
    *[
        "<div>",
        "</div>",
        '<DIV class="a b">',
        "<span class=a>",
        "</span>",
        "<span hidden>",
        "<ul>",
        "</ul>",
        "<li>",
        "</li>",
    ],
    *[
        "<li class='b' style='display : none'>",
        "<br class=a>",
        '<p title="x > y" class=b>',
        "</p>",
        "<!-- <li> -->",
    ],
    *[
        '<script>"<li></div>"</script>',
        "<style>.a{}</style>",
        "text",
        " &amp;lt; ",
        "1 < 2",
        "\n",
    ],
]


def read(html, selector, extractor=Page.text):
    page = Page(html, TagCache())
    return [
        extractor(page, element)
        for element in page.select(parse_selector(selector), WHOLE_PAGE)
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30),
    st.sampled_from(["li", ".a", "div.a.b", ".b .a", "ul li span"]),
)
def test_malformed_html_parsing_matches_reference_parser(fragments, selector):
    html = "".join(fragments)
    expected = [
        (e.text(), e.prose(), e.visible, e.source)
        for e in brute_force.parse(html).select(selector)
    ]
    assert (
        read(
            html,
            selector,
            lambda page, e: (
                page.text(e),
                page.prose(e),
                not page.hidden[e],
                page.source(e),
            ),
        )
        == expected
    )


@settings(deadline=None, database=None)
@given(st.text(), st.text())
def test_escaped_text_and_href_round_trip(text, href):
    html = f'<a href="{escape(href)}">{escape(text)}</a>'
    assert read(
        html, "a", lambda page, link: (page.text(link), page.attribute(link, "href"))
    ) == [(text, href)]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text(alphabet="<>/!-='\" &#;ali"))
def test_parses_arbitrary_malformed_input(html):
    assert all(source in html for source in read(html, "a", Page.source))


@pytest.mark.parametrize(
    "cut_off", ["<li", '<li class="a > b', "</p", "<!-- <li>", "<script><li>", "<!DOC"]
)
def test_truncated_markup_yields_no_text_or_elements(cut_off):
    assert read(f"<p>kept{cut_off}", "p", Page.prose) == ["kept"]
    assert read(f"<p>kept{cut_off}", "li") == []


def test_url_query_parameters_are_not_decoded_as_entities():
    assert read(
        '<a href="?a=1&copy=2&amp;b">',
        "a",
        lambda page, link: page.attribute(link, "href"),
    ) == ["?a=1&copy=2&b"]


def test_displayed_text_skips_hidden_elements_and_joins_with_spaces():
    assert read(
        "<p>a<i hidden>x<b hidden>y</b>z</i><b>b</b><img hidden>c</p>",
        "p",
        Page.displayed,
    ) == ["a b c"]


def test_deep_nesting_does_not_hit_recursion_limit():
    assert read("<div>" * 20_000 + "<b>x", "div b") == ["x"]


@pytest.mark.parametrize(
    "selector", ["", "a > b", "#id", "a[href]", "a, b", "a:first-child", "*", "a."]
)
def test_unsupported_selectors_are_rejected_before_reading(spark, selector):
    with pytest.raises(ValueError, match="unsupported selector"):
        select_custom_fields(spark, "/no/such/folder", {"field": selector})


def test_page_language_uses_first_html_element(spark):
    cases = {
        "<!DOCTYPE html><!-- <html lang=fr> --><script>'<html lang=es>'</script><htmlx lang=it><html lang=DE-at>": "de",
        '<p title="<html lang=fr>">1 < 2<HTML\nlang="&#101;n">': "en",
        "<html><html lang=fr>": None,
        "<p>" * 50_000: None,
    }
    result_df = with_page_language(
        spark.createDataFrame(list(enumerate(cases)), "page_id int, html string")
    )
    assert [
        row.page_language for row in result_df.orderBy("page_id").collect()
    ] == list(cases.values())


def test_extracts_records_with_custom_card_selector_and_fields(spark):
    fields = [Field("title", "h2"), Field("picture", "img", attribute="SRC")]
    pages_df = spark.createDataFrame(
        [(1, "<div class=ad><h2> A </h2><img src=a.png></div><div class=ad>")],
        "id int, html string",
    )
    parsed_df = parse_pages(
        pages_df, per_card=build_record_extractors(fields), card_selector="div.ad"
    )
    assert extract_card_records(parsed_df, "id", fields=fields).collect() == [
        (1, 0, ["A"], "a.png"),
        (1, 1, None, "N/A"),
    ]


def test_oversized_numeric_character_reference_does_not_drop_pages(spark, tmp_path):
    # Synthetic input: numeric character references that exceed Python's integer conversion digit limit.
    titles = [f"a&#{'9' * 5000};", f"&#{'0' * 5000}66;"]
    pages = [
        make_fetch_row(1, 1, titles=titles, has_next=True),
        make_fetch_row(2, 2, titles=["c"]),
    ]
    data_dir = write_tables(tmp_path, crawls=[{"crawl_id": 1}], listing_pages=pages)
    expected_names = ["B", "a\N{REPLACEMENT CHARACTER}", "c"]
    assert (
        sorted(row.name for row in scrape_to_sheet(spark, data_dir).collect())
        == expected_names
    )
    assert (
        sorted(row.name[0] for row in listing_records(spark, data_dir).collect())
        == expected_names
    )
    assert sorted(row.text for row in html_to_text(spark, data_dir).collect()) == [
        expected_names[1] + "B",
        "c",
    ]


def test_page_errors_are_reported_or_raised_and_fallback_can_be_disabled(
    spark, tmp_path
):
    # Synthetic input: a page containing invalid UTF-8.
    corrupt_html = when(
        col("page_id") == 1, lit(b"<li class=s-item>\xff").cast("string")
    ).otherwise(col("html"))
    pages_df = create_table_df(
        spark,
        "listing_pages",
        [{"page_id": 1}, {"page_id": 2, "html": "<li class=s-item>only $5"}],
    )
    data_dir = f"{tmp_path}/in"
    pages_df.withColumn("html", corrupt_html).write.parquet(
        f"{data_dir}/listing_pages.parquet"
    )

    recovered_df = scrape_with_fallback(
        spark, data_dir, f"{tmp_path}/out", {"price": ".price"}
    )
    assert recovered_df.collect() == [(2, 0, "price", "$5", "fallback")]
    [failed_page] = spark.read.parquet(f"{tmp_path}/out/failed_pages").collect()
    assert failed_page.page_id == 1 and failed_page.reason.startswith(
        "UnicodeDecodeError"
    )
    no_fallback_df = scrape_with_fallback(
        spark, data_dir, selectors={"price": ".price"}, fallback=None
    )
    assert no_fallback_df.collect() == [(2, 0, "price", "N/A", "none")]
    with pytest.raises(PythonException, match="UnicodeDecodeError"):
        listing_records(spark, data_dir).collect()
