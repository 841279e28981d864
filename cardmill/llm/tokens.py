"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from cardmill.llm.arrays import binary_array, binary_parts, lengths_to_offsets
from cardmill.llm.texts import chunks

WORD_CACHE_SIZE = 2**20

# Possible leading bytes of a whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PROBE_TEXT = (
    " It's a  probe,\n\n of 12 345 CamelCase.\nWords:  naïve ΟΔΟΣ \u0301語 '' . end  "
)
# The code points of the Latin, Greek and Cyrillic alphabets.
_ALPHABETS = [*range(0x250), *range(0x386, 0x530)]
_CHUNK_BYTES = 2**22
_MAX_CACHED_WORD_LENGTH = 40


class Piece(NamedTuple):
    """A slice of a tokenized document, with its index (``piece``) and token offset (``start``) in that document."""

    doc_id: int | None
    piece: int
    start: int
    ids: np.ndarray


class Encoder:
    """Wraps a ``tokenizers`` tokenizer with a word cache to produce identical ids several times faster.

    The file is only needed on the machine that creates the encoder. Tokenizers whose ids for a word depend on
    neighbouring words are rejected. With ``special_as_text``, special tokens in the input are encoded as plain text.
    The cache holds up to ``n_remembered`` words at about 200 bytes each.
    """

    def __init__(
        self,
        path: str,
        end_id: int,
        special_as_text: bool = False,
        n_remembered: int = WORD_CACHE_SIZE,
    ):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        tokenizer = self._load()
        self.end_id = end_id
        self._n_remembered = n_remembered
        self.dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._end, self._words = np.array([end_id], self.dtype), _WordIdCache(
            tokenizer, self.dtype, n_remembered
        )
        if self.encode([_PROBE_TEXT.encode()])[0][:-1].tobytes() != self._words.of(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} does not encode words independently of each other"
            )

    def __getstate__(self) -> dict:
        return {**vars(self), "_words": None}

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each text in full and append ``end_id``. No other special tokens are added.

        Texts are split before each space not followed by whitespace, and each distinct word is looked up once.
        """
        if self._words is None:
            self._words = _WordIdCache(self._load(), self.dtype, self._n_remembered)
        data = np.frombuffer(b"".join([*texts, b"\0"]), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = data == ord(" ")
        space_offsets = np.flatnonzero(is_boundary)
        is_boundary[space_offsets[_MAY_BEGIN_SPACE[data[space_offsets + 1]]]] = (
            is_boundary[text_offsets - 1]
        ) = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = binary_array(data, np.diff(word_offsets)).dictionary_encode()
        encoded_words = [
            self._words[word]
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed_ids, sizes = binary_parts(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        id_offsets = lengths_to_offsets(sizes)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return [
            np.append(packed_ids[start:end].view(self.dtype), self._end)
            for start, end in pairwise(id_offsets)
        ]

    def pieces(
        self, docs: Iterable[tuple[int | None, bytes]], max_length: int
    ) -> Iterator[Piece]:
        """Encode each document and yield pieces of ``max_length`` ids plus any remainder, without truncation."""
        for rows in chunks(docs, lambda row: 64 + len(row[1]), _CHUNK_BYTES):
            doc_ids, texts = zip(*rows, strict=True)
            for doc_id, ids in zip(doc_ids, self.encode(texts), strict=True):
                for piece_no, start in enumerate(range(0, len(ids), max_length)):
                    yield Piece(
                        doc_id, piece_no, start, ids[start : start + max_length]
                    )

    def spellings(self) -> pa.Array:
        """Return the decoded bytes of each token in a byte-level vocabulary, indexed by id."""
        tokenizer = self._load()
        if not isinstance(tokenizer.decoder, ByteLevel):
            raise ValueError("only the ids of a byte-level vocabulary stand for bytes")
        # Visible Latin-1 characters map to themselves; all other bytes are remapped to code points starting at 256.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocab = enumerate(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
        token_bytes = [
            (
                token.encode()
                if i in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )
            for i, token in vocab
        ]
        return pa.array(token_bytes, pa.large_binary())

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer


def load_byte_encoder(
    folder: str | None = None, n_remembered: int = WORD_CACHE_SIZE
) -> Encoder:
    """Load the lossless byte-level BPE encoder. Documents end with ``<|endoftext|>``."""
    path = get_tokenizer_path("byte_bpe_50k.json", folder)
    return Encoder(path, end_id=50256, special_as_text=True, n_remembered=n_remembered)


def load_word_encoder(folder: str | None = None) -> Encoder:
    """Load the lowercase BPE encoder with end-of-word markers. Documents end with id 1."""
    return Encoder(get_tokenizer_path("word_bpe_49k.json", folder), end_id=1)


def get_tokenizer_path(filename: str, folder: str | None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {filename}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, filename)


class _WordIdCache(dict):
    """Cache of packed token ids by word. When full, it evicts the newest entries, which tend to be the rarest words.

    Normalization and pre-tokenization are much slower than BPE merges, so an uncached word of plain letters is
    translated per character and passed directly to the model. Trailing punctuation or newlines are looked up separately.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype, capacity: int):
        super().__init__()
        self._capacity = capacity
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._type_code = dtype.char
        pretokenized = {
            letter: self._split(letter)
            for letter in filter(str.isalpha, map(chr, _ALPHABETS))
        }
        letter_map = {
            letter: parts[0]
            for letter, parts in pretokenized.items()
            if len(parts) == 1
        }
        self._spelling = str.maketrans(
            {**letter_map, " ": self._split(" a")[0].removesuffix("a")}
        )
        letter_pattern = f"[{''.join(letter_map)}]"
        self._find_head = re.compile(
            rf"( ?{letter_pattern}++)(?![^\0-\x7f])|[.,]?\n(?={letter_pattern})"
        ).match

    def of(self, text: str) -> bytes:
        return array(
            self._type_code, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return self.of(text)
        if not (prefix_match := self._find_head(text)):
            ids = self.of(text)
        elif prefix_match[1] == text:
            ids = array(
                self._type_code,
                [token.id for token in self._merge(text.translate(self._spelling))],
            ).tobytes()
        else:
            ids = (
                self[prefix_match[0].encode()]
                + self[text[prefix_match.end() :].encode()]
            )
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 8):
                self.popitem()
        self[word] = ids
        return ids

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
