"""Detect the encoding of saved pages from their bytes and decode them, as a browser does without an HTTP header."""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardmill.batches import limit_arrow_batch_size, slice_batches

DEFAULT_ENCODING = "utf-8"
PRESCAN_BYTES = 1024

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}

# Maps each encoding that a page can declare to its Python codec.
_CODECS = {
    "utf-8": "utf-8",
    **{
        f"windows-{code_page}": f"cp{code_page}"
        for code_page in (874, *range(1250, 1259))
    },
    **{
        f"iso-8859-{part}": f"iso8859-{part}"
        for part in (*range(2, 9), 10, *range(13, 17))
    },
    "ibm866": "cp866",
    "koi8-r": "koi8-r",
    "koi8-u": "koi8-u",
    "macintosh": "mac-roman",
    "x-mac-cyrillic": "mac-cyrillic",
    "gbk": "gb18030",
    "gb18030": "gb18030",
    "big5": "big5hkscs",
    "euc-jp": "euc-jp",
    "iso-2022-jp": "iso2022-jp",
    "shift_jis": "cp932",
    "euc-kr": "cp949",
}
# Maps regexes for the other labels that browsers accept to their canonical encodings.
_ENCODING_ALIASES = {
    r"(?:us-)?ascii|l(?:atin)?1|iso[-_]?8859-?1": "windows-1252",
    r"l(?:atin)?5|iso[-_]?8859-?9": "windows-1254",
    r"tis-620|iso[-_]?8859-?11": "windows-874",
    r"(?:x-)?cp(125[0-8])": r"windows-\1",
    r"l(?:atin)?([234])": r"iso-8859-\1",
    r"iso[-_]?8859-?([0-9]+)": r"iso-8859-\1",
    r"(?:cp)?866": "ibm866",
    r"koi8(?:_r)?": "koi8-r",
    r"gb_?2312|x-gbk": "gbk",
    r"shift-jis|(?:x-)?sjis|windows-31j": "shift_jis",
    r"ks_c_5601-1987|windows-949": "euc-kr",
}

_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"?+|'[^']*+'?+|[^\s>]*+))?+"""
_ATTRIBUTES = re.compile(_ATTRIBUTE, re.ASCII)
_COMMENT_OR_TAG = re.compile(
    rf"<!(?=--).*?(?:-->|\Z)|<(?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>(?:[\s/]++|{_ATTRIBUTE})*+)(?P<end>>?)",
    re.ASCII | re.DOTALL,
)
_CHARSET_IN_CONTENT = re.compile(r"""charset\s*=\s*["']?([^\s"';]+)""", re.ASCII)


def decode_pages(files: DataFrame) -> DataFrame:
    """Replace the binary ``content`` column with ``encoding`` and ``html``. Null is treated as an empty page."""
    decoded_schema = StructType.fromDDL("encoding string, html string")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content"):
            pages = (
                decode_page(content.as_py() or b"") for content in batch["content"]
            )
            passthrough = batch.drop_columns("content")
            decoded = map(pa.array, zip(*pages, strict=True))
            yield pa.record_batch(
                [*passthrough.columns, *decoded],
                [*passthrough.schema.names, *decoded_schema.names],
            )

    return limit_arrow_batch_size(files).mapInArrow(
        decode_batches, StructType([*files.drop("content").schema, *decoded_schema])
    )


def decode_page(content: bytes) -> tuple[str, str]:
    """Return a page's encoding and decoded text, replacing invalid bytes with U+FFFD.

    A byte-order mark takes precedence and is stripped. Otherwise the first declared charset is used, falling back to
    UTF-8 if it is missing or unknown. Declared UTF-16 also means UTF-8, since the declaration was readable as ASCII.
    """
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            return encoding, content[len(bom) :].decode(encoding, "replace")
    encoding = resolve_encoding(find_declared_charset(content))
    return encoding, content.decode(_CODECS[encoding], "replace")


def find_declared_charset(content: bytes) -> str:
    """Return the lowercase charset label of the first ``meta`` tag that declares one, or an empty string.

    The tag must end within the first ``PRESCAN_BYTES``. Tags inside comments or another tag's attributes are ignored.
    """
    for match in _COMMENT_OR_TAG.finditer(
        content[:PRESCAN_BYTES].lower().decode("latin-1")
    ):
        if match["tag"] == "meta" and match["end"]:
            # Keep the first occurrence of a duplicate attribute.
            attrs = {
                name: value.strip("\"'")
                for name, value in reversed(_ATTRIBUTES.findall(match["attributes"]))
            }
            charset_match = _CHARSET_IN_CONTENT.search(attrs.get("content", ""))
            if "charset" in attrs:
                return attrs["charset"].strip()
            if charset_match and attrs.get("http-equiv") == "content-type":
                return charset_match[1]
    return ""


def resolve_encoding(label: str) -> str:
    """Resolve a lowercase label to its canonical encoding, or to ``DEFAULT_ENCODING`` if it is unknown."""
    if label not in _CODECS:
        matches = (
            (re.fullmatch(pattern, label), name)
            for pattern, name in _ENCODING_ALIASES.items()
        )
        label = next((match.expand(name) for match, name in matches if match), label)
    return label if label in _CODECS else DEFAULT_ENCODING
