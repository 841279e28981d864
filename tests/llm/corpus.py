"""Small synthetic corpora for tests."""

import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = ["ka", "lo", "Mi", "ren", "tu", "és", "ñ", "語", "Ö", "sha", "q", "7"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words here",
    "\x00\x00 nul \x00 bytes \x1f in\x85side",
    "😀 İstanbul ΟΔΟΣ é ́x it's  I'LL <|endoftext|> a<|startoftext|>b",
    "a" * 700,
    "a" * 701,
    "ha " * 400,
    "line #1\r\nline #1\r\n\n \nline #1\n \n",
]


def prose(seed, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_every_nth_word(text: str, n: int, seed=0) -> str:
    return " ".join(
        f"x{seed}{i}" if i % n == n // 2 else word
        for i, word in enumerate(text.split(" "))
    )


@cache
def mixed_corpus() -> dict[int, str | None]:
    """Return a corpus keyed by shuffled document IDs.

    It contains edge cases, regular texts, one very long text, exact duplicates, near-duplicates and shared passages.
    """
    rng = random.Random(1)
    passage = prose("passage", 70)
    regular_texts = [prose(i, rng.choice([5, 49, 50, 120, 400])) for i in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *regular_texts,
        prose("long", 20_000),
        *[prose("copy", 150)] * 25,
    ]
    texts += [replace_every_nth_word(prose("near", 900), 400 + i, i) for i in range(8)]
    texts += [
        f"{prose(('before', i), i * 3)}\n{passage}. {prose(('after', i), 40)}"
        for i in range(12)
    ]
    texts += [
        f"{prose('long', 12_000)[-9000:]}\n{passage}\n{passage}",
        prose(3, 60).upper(),
    ]
    ids = rng.sample(range(-20, 400), len(texts) - 1)
    return dict(zip([*ids, 2**62], texts, strict=True))


def create_documents_df(spark, texts):
    """Create a DataFrame with ``doc_id`` and ``text`` columns from a dict or (ID, text) pairs."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    return spark.createDataFrame(_table(rows, "doc_id", "text"))


def write_corpus_tables(out_dir, **tables) -> str:
    """Write each table of (ID, text) pairs as Parquet, adding the corpus metadata columns to ``documents``."""
    for name, rows in tables.items():
        table = _table(
            list(rows), "doc_id" if name == "documents" else "item_id", "text"
        )
        if name == "documents":
            lengths = [
                None if text is None else len(text)
                for text in table["text"].to_pylist()
            ]
            table = table.append_column("lang", pa.nulls(len(table), pa.string()))
            table = table.append_column(
                "source", pa.array(["web"] * len(table), pa.string())
            )
            table = table.append_column("n_chars", pa.array(lengths, pa.int64()))
        pq.write_table(table, f"{out_dir}/{name}.parquet")
    return str(out_dir)


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def _table(rows: list[tuple], id_col: str, text_col: str) -> pa.Table:
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    return pa.table(
        {id_col: pa.array(ids, pa.int64()), text_col: pa.array(texts, pa.string())}
    )
