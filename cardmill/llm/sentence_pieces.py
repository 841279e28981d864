"""Vectorised SentencePiece BPE encoding and decoding that processes all words in a chunk at once.

The symbols of a chunk's distinct words are stored in one flat array. Each round merges the lowest-ranked pair in
every word, taking the leftmost on ties. The arrays are then compacted, and words with no mergeable pairs are removed
from the active set.
"""

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from cardmill.llm.arrays import (
    binary_array,
    binary_parts,
    lengths_to_offsets,
    list_array,
    list_parts,
    segment_sums,
    expand_ranges,
)
from cardmill.llm.texts import CachedBroadcast, text_bytes, with_chunk_columns
from cardmill.llm.tokens import get_tokenizer_path

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_NO_RANK = 2**31 - 1
# Merging takes up to one round per symbol, so words longer than this are merged block by block.
_BLOCK_SYMBOLS = 128
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_PROBE_TEXT = (
    "  It's a  probe,\r\n\tof 12345 unremarkable Words: naïve ﬁ ２ ΟΔΟΣ 語 𓀀 <s> <0x41>"
    + " " * 40
    + "end "
)


def encode_pieces(docs: DataFrame, model: "PieceModel") -> DataFrame:
    """Add an ``ids`` column matching the sentencepiece library's encoding of the text, without BOS/EOS or sampling.

    Rows are encoded independently, including duplicates, with no shuffle. Null or empty text yields no ids, invalid
    UTF-8 bytes are read as U+FFFD, and empty input gives an empty result. Ties merge the leftmost pair first.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, model)

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [list_array(*broadcast_model.value.encode(texts.to_pylist()))]

    return with_chunk_columns(docs, encode, "ids array<int>", text_bytes())


def decode_pieces(rows: DataFrame, model: "PieceModel") -> DataFrame:
    """Add a ``decoded`` column matching the sentencepiece library's decoding of ``ids``.

    Null ids are skipped, a null or empty list decodes to an empty string, and out-of-vocabulary ids decode as the
    unknown piece. Rows are decoded independently, so duplicates are preserved and empty input gives an empty result.
    """
    broadcast_model = CachedBroadcast(rows.sparkSession, model)

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        counts = segment_sums(ids.is_valid().to_numpy(zero_copy_only=False), lengths)
        return [
            pa.array(
                broadcast_model.value.decode(ids.drop_null().to_numpy(), counts),
                pa.string(),
            )
        ]

    return with_chunk_columns(rows, decode, "decoded string", col("ids"))


def piece_model(folder: str | None = None) -> "PieceModel":
    """Load the 32,000-piece BPE model with byte fallback."""
    return PieceModel(get_tokenizer_path("piece_bpe_32k.model", folder))


class PieceModel:
    """Lookup tables for a BPE model with identity normalisation, a dummy space prefix and byte fallback.

    Other model configurations are rejected. The model file is only needed on the machine that builds the instance.
    ``spellings`` maps each token id to its bytes.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        ids = list(range(len(processor)))
        names = processor.id_to_piece(ids)
        is_byte = np.array(processor.is_byte(ids))
        self._is_control = np.array(processor.is_control(ids))
        self._unknown = processor.unk_id()
        is_normal = ~(is_byte | self._is_control | np.array(processor.is_unknown(ids)))
        if is_byte.sum() != 256 or any(processor.is_unused(ids)):
            raise ValueError(f"{path} lacks byte fallback or has unused pieces")

        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        pieces = [
            name.replace(SPACE_MARK, " ") if normal else ""
            for name, normal in zip(names, is_normal, strict=True)
        ]
        piece_bytes = [piece.encode() for piece in pieces]
        piece_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        for byte, byte_id in enumerate(self._byte_ids):
            piece_bytes[byte_id] = bytes([byte])
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self._opens_with_space = np.array([piece.startswith(" ") for piece in pieces])
        self._merges = Merges(pieces, processor.get_score(ids))
        if self.encode([_PROBE_TEXT.encode()])[0].tolist() != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(f"{path} normalises its texts or is no BPE model")

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the flattened token ids and the token count per text."""
        prefixed = [
            " " + _decode_utf8_lossy(text).replace(SPACE_MARK, " ") if text else ""
            for text in texts
        ]
        symbols, counts = self._merges.apply(prefixed)
        # Out-of-vocabulary characters are stored as ~code_point, so they are negative.
        oov_indices = np.flatnonzero(symbols < 0)
        code_points = ~symbols[oov_indices]
        widths = np.ones(len(symbols), np.int64)
        widths[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, widths)
        ids[ids < 0] = self._byte_ids[
            np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return ids, segment_sums(widths, counts)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Invert ``encode``. Control ids are dropped, and each byte id outside a valid character becomes U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self._unknown)
        data, widths = binary_parts(self.spellings.take(ids))
        data, byte_offsets, text_offsets = (
            data.tobytes(),
            lengths_to_offsets(widths),
            lengths_to_offsets(counts),
        )
        control_pos = np.flatnonzero(self._is_control[ids])
        nonempty_pos = np.append(np.flatnonzero(widths), len(ids))
        starts = np.minimum(
            nonempty_pos[np.searchsorted(nonempty_pos, text_offsets[:-1])],
            text_offsets[1:],
        )
        control_spans = np.searchsorted(
            control_pos, np.column_stack([starts, text_offsets[1:]])
        )

        texts = []
        for start, end, span in zip(
            starts.tolist(),
            text_offsets[1:].tolist(),
            control_spans.tolist(),
            strict=True,
        ):
            byte_start = byte_offsets[start] + (
                start < end and self._opens_with_space[ids[start]]
            )
            boundaries = [
                byte_start,
                *byte_offsets[control_pos[slice(*span)]],
                byte_offsets[end],
            ]
            texts.append(
                "".join(
                    _decode_utf8_lossy(data[left:right])
                    for left, right in pairwise(boundaries)
                )
            )
        return texts


class Merges:
    """BPE merge table that merges adjacent symbols whose concatenation is in ``pieces``, highest score first.

    A symbol is a piece id, or ``~code_point`` for an out-of-vocabulary character. Empty pieces are never produced.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        vocab = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
        symbols = {character: ~ord(character) for character in "".join(pieces)} | vocab
        merge_rules = [
            (symbols[piece[:split]], symbols[piece[split:]], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        ]
        left_ids, right_ids, self._merged = (
            np.array(merge_rules, np.int32).reshape(-1, 3).T
        )
        self._pairs = pd.Index(_pair_keys(left_ids, right_ids))
        # A failed pair lookup returns -1, which indexes the trailing _NO_RANK sentinel.
        self._ranks = np.append(
            np.unique(np.negative(scores), return_inverse=True)[1][self._merged],
            _NO_RANK,
        )
        bigrams = np.array(
            [*{(ord(a), ord(b)) for piece in vocab for a, b in pairwise(piece)}],
            np.int32,
        )
        self._inner_pairs = pd.Index(_pair_keys(*bigrams.reshape(-1, 2).T))
        self._pieces = pieces
        characters = [piece for piece in vocab if len(piece) == 1]
        self._symbol_of = ~np.arange(0x110000, dtype=np.int32)
        self._symbol_of[list(map(ord, characters))] = list(map(vocab.get, characters))

    def apply(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges, returning the flattened symbols and the symbol count per text.

        Texts are split into *words* at character bigrams that occur in no piece. Each distinct word is merged once.
        """
        code_points = _code_points("".join(texts))
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._inner_pairs.get_indexer(_pair_keys(code_points[:-1], code_points[1:]))
            < 0
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = binary_array(
            code_points.view(np.uint8), np.diff(boundaries) * code_points.itemsize
        ).dictionary_encode()
        data, sizes = binary_parts(words.dictionary)
        merged = list_array(
            *self._merge_words(
                data.view(code_points.dtype), sizes // code_points.itemsize
            )
        )
        symbols, counts = list_parts(merged.take(words.indices))
        return symbols, segment_sums(
            counts, np.diff(np.searchsorted(boundaries, text_offsets))
        )

    def _merge_words(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``apply``, but for a flat array of words of any length."""
        is_long = lengths > _BLOCK_SYMBOLS
        offsets = lengths_to_offsets(lengths)
        symbols, counts = self._merge_in_rounds(
            code_points[np.repeat(~is_long, lengths)], lengths[~is_long]
        )
        long_words = [
            self._merge_in_blocks(code_points[offsets[i] : offsets[i + 1]])
            for i in np.flatnonzero(is_long)
        ]
        symbols = np.concatenate([symbols, *long_words])
        counts = np.append(counts, np.fromiter(map(len, long_words), np.int64))
        input_order = np.argsort(np.argsort(is_long, kind="stable"))
        return (
            symbols[
                expand_ranges(
                    lengths_to_offsets(counts)[input_order], counts[input_order]
                )
            ],
            counts[input_order],
        )

    def _merge_in_rounds(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge the leftmost lowest-ranked pair in each word until no mergeable pairs remain."""
        symbols = self._symbol_of[code_points]
        active = np.arange(len(lengths))
        starts = lengths_to_offsets(lengths)
        pairs = self._pair_numbers(symbols, np.arange(len(symbols)))
        results = np.empty_like(symbols)
        counts = np.empty_like(lengths)
        while len(active):
            offsets = lengths_to_offsets(lengths)
            pairs[offsets[1:] - 1] = -1
            min_keys = np.minimum.reduceat(
                self._ranks[pairs] << 32 | np.arange(len(pairs)), offsets[:-1]
            )
            is_done = min_keys >> 32 == _NO_RANK
            drop = np.repeat(is_done, lengths)
            counts[active[is_done]] = lengths[is_done]
            results[expand_ranges(starts[active[is_done]], lengths[is_done])] = symbols[
                drop
            ]

            merge_pos = min_keys[~is_done] & 0xFFFFFFFF
            symbols[merge_pos], drop[merge_pos + 1] = (
                self._merged[pairs[merge_pos]],
                True,
            )
            symbols = symbols[~drop]
            pairs = pairs[~drop]
            active = active[~is_done]
            lengths = lengths[~is_done] - 1
            merge_pos += lengths_to_offsets(lengths)[:-1] - offsets[:-1][~is_done]
            changed_pos = np.concatenate([merge_pos - 1, merge_pos])
            pairs[changed_pos] = self._pair_numbers(symbols, changed_pos)
        return results[expand_ranges(starts[:-1], counts)], counts

    def _merge_in_blocks(self, code_points: np.ndarray) -> np.ndarray:
        """Merge a single long word block by block in linear time.

        A symbol sequence is the correct encoding if and only if every adjacent pair re-encodes to itself. Each block
        is therefore merged together with the preceding symbols, doubling the overlap until its first symbol is stable.
        """

        @lru_cache
        def merge_text(text: str) -> list[int]:
            return self._merge_in_rounds(_code_points(text), np.array([len(text)]))[
                0
            ].tolist()

        def to_text(symbols: list[int]) -> str:
            return "".join(
                self._pieces[symbol] if symbol >= 0 else chr(~symbol)
                for symbol in symbols
            )

        word = code_points.tobytes().decode("utf-32-le")
        merged = []
        for start in range(0, len(word), _BLOCK_SYMBOLS):
            block = word[start : start + _BLOCK_SYMBOLS]
            overlap = 2
            while (
                overlap < len(merged)
                and merge_text(to_text(merged[-overlap:]) + block)[0]
                != merged[-overlap]
            ):
                overlap *= 2
            merged[-overlap:] = merge_text(to_text(merged[-overlap:]) + block)
        return np.array(merged, np.int32)

    def _pair_numbers(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            _pair_keys(symbols[positions], symbols.take(positions + 1, mode="clip"))
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
