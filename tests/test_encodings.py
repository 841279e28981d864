"""Tests for decoding saved page files in various encodings. All pages, including corrupt ones, are synthetic."""

import codecs

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardmill.cli import main
from cardmill.plans.scraping import scrape_page_folder
from cardmill.sources.encodings import _CODECS, decode_page
from tests.support import assert_same_rows

TITLE = "Ноутбук Drövik 型 🔥 €"
PRICE = "125\xa0000 тенге"
PAGE = f"<ul><li class=s-item><p class=s-item__title>{TITLE}</p><b class=s-item__price>{PRICE}</b></ul>"


def encode_page_with_charset(charset: str, codec: str) -> bytes:
    return f'<meta charset="{charset}">{PAGE}'.encode(codec, "xmlcharrefreplace")


@pytest.mark.parametrize(
    ("head", "encoding"),
    [
        ("", "utf-8"),
        ("<meta charset=koi8-r>", "koi8-r"),
        ("<META\nCharSet = ' Windows-1251 ' />", "windows-1251"),
        ("<meta/charset=cp1251>", "windows-1251"),
        (
            '<meta content="text/html;CHARSET=Shift_JIS; x" HTTP-EQUIV=Content-Type>',
            "shift_jis",
        ),
        (
            "<meta http-equiv='content-type' content='text/html; charset=\"gb2312\"'>",
            "gbk",
        ),
        ("<meta charset=ISO-8859-1>", "windows-1252"),
        ("<meta charset=iso8859-15>", "iso-8859-15"),
        (
            "<meta name=viewport><meta charset=koi8-r charset=big5><meta charset=big5>",
            "koi8-r",
        ),
        ('<meta name=topic content="charset=koi8-r">', "utf-8"),
        ("<metal charset=koi8-r><script charset=koi8-r></script>", "utf-8"),
        ("<!-- > <meta charset=big5> --><!--><meta charset=koi8-r>", "koi8-r"),
        ("<a title='> <meta charset=big5>'><meta charset=koi8-r>", "koi8-r"),
        ("<meta charset=klingon><meta charset=koi8-r>", "utf-8"),
        ("<meta charset=utf-16>", "utf-8"),
        ("<meta charset=rot13>", "utf-8"),
        ("<meta charset=koi8-r>".rjust(1024), "koi8-r"),
        ("<meta charset=koi8-r>".rjust(1025), "utf-8"),
    ],
    ids=lambda value: value.strip()[:40],
)
def test_uses_first_charset_declaration_within_1024_bytes(head, encoding):
    assert decode_page(f"{head}<p>".encode()) == (encoding, f"{head}<p>")


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16le", "utf-16be"])
def test_first_bom_is_stripped_and_overrides_declared_charset(encoding):
    text = f"\N{BYTE ORDER MARK}<meta charset=koi8-r>{PAGE}"
    assert decode_page(f"\N{BYTE ORDER MARK}{text}".encode(encoding)) == (
        encoding,
        text,
    )


@given(
    st.sampled_from(
        [
            b"",
            codecs.BOM_UTF16_LE,
            *(b"<meta charset=%s>" % n.encode() for n in _CODECS),
        ]
    ),
    st.binary(),
)
def test_arbitrary_bytes_decode_to_valid_unicode(prefix, body):
    decode_page(prefix + body)[1].encode()


def test_scraped_listing_is_identical_across_encodings(spark, tmp_path):
    files = {
        "1.html": ("utf-8", PAGE.encode()),
        "deep/er/2.htm": ("utf-16le", codecs.BOM_UTF16_LE + PAGE.encode("utf-16le")),
        "my page.HTML": (
            "windows-1251",
            encode_page_with_charset("windows-1251", "cp1251"),
        ),
        "4.html": ("windows-1252", encode_page_with_charset("latin1", "cp1252")),
        "5.html": ("shift_jis", encode_page_with_charset("x-sjis", "shift_jis")),
        "6.html": ("utf-8", encode_page_with_charset("unheard-of", "utf-8")),
    }
    for name, (_, content) in {**files, "7.css": files["1.html"]}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    expected = zip([1, 2, None, 4, 5, 6], files.values(), strict=True)
    assert_same_rows(
        scrape_page_folder(spark, str(tmp_path)).select(
            "page_id", "encoding", "name", "price"
        ),
        [(page_id, encoding, TITLE, PRICE) for page_id, (encoding, _) in expected],
    )


def test_only_invalid_bytes_are_replaced_in_corrupt_files(spark, tmp_path, monkeypatch):
    card = "<li class=s-item><p class=s-item__title>a"
    (tmp_path / "1.html").write_bytes(card.encode() + b"\xffb")
    (tmp_path / "2.html").write_bytes(
        codecs.BOM_UTF16_BE + f"{card}b".encode("utf-16be")[:-1]
    )
    (tmp_path / "3.html").write_bytes(b"")
    monkeypatch.setattr("cardmill.cli.build_session", lambda: spark)
    main(["scrape", str(tmp_path), "--result", f"{tmp_path}/cards"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cards").select("page_id", "name"),
        [(1, "a�b"), (2, "a�")],
    )
