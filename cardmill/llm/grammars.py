"""Build a Re-Pair grammar for each text in a chunk, replacing every repeated pair of symbols with a rule."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from cardmill.llm.arrays import lengths_to_offsets

# Break ties between pairs by golden-ratio hashing, so a long repeat takes a logarithmic number of rounds.
_HASH_MULTIPLIER = 0x9E3779B1


class Rules(NamedTuple):
    """A batch of non-overlapping nonterminals, each of which expands to two earlier symbols.

    Nonterminal ``r`` derives ``lengths[r]`` words, of which ``left_lengths[r]`` come from its left symbol. It occurs at
    ``n_uses[r]`` positions, which ``uses`` lists grouped by nonterminal.
    """

    left_lengths: np.ndarray
    lengths: np.ndarray
    n_uses: np.ndarray
    uses: np.ndarray

    @property
    def first_uses(self) -> np.ndarray:
        return self.uses[lengths_to_offsets(self.n_uses)[:-1]]


class Grammar:
    """Per-text grammars over concatenated word ids, with ``counts`` words per text. Texts never share rules."""

    def __init__(self, word_ids: np.ndarray, counts: np.ndarray):
        self._owners = np.repeat(np.arange(len(counts)), counts)
        # Symbols form a doubly linked list, with each stored at the position of its first word.
        self._symbols, terminals = pd.factorize(self._owners << 32 | word_ids)
        self._before = np.arange(-1, len(word_ids))
        self._after = np.arange(1, len(word_ids) + 1)
        self._is_start = np.ones(len(word_ids), bool)
        self._n_symbols = len(terminals)

    def rules(self) -> Iterator[Rules]:
        """Yield all nonterminals bottom-up, ending with the start symbol of each text."""
        yield from self.replace_repeated_pairs()
        yield from self.join_the_rest()

    def replace_repeated_pairs(self) -> Iterator[Rules]:
        """Replace the most frequent pair in each text with a new symbol until no pair occurs twice.

        A replacement never increases the frequency of a neighbouring pair. A pair that outranks all overlapping pairs
        is therefore unaffected by earlier replacements, so all such pairs are replaced in one round. For the same
        reason, a pair that occurs once is never revisited. Occurrences are tracked by the position of their right symbol.
        """
        right_starts = np.flatnonzero(self._owners[1:] == self._owners[:-1]) + 1
        while len(right_starts):
            starts = self._before[right_starts]
            pairs, _ = pd.factorize(
                self._symbols[starts] * self._n_symbols + self._symbols[right_starts]
            )
            overlaps = starts[1:] == right_starts[:-1]
            is_counted = (
                _positions_in_chains(overlaps & (pairs[1:] == pairs[:-1])) % 2 == 0
            )
            frequencies = np.bincount(pairs[is_counted])
            priority_diffs = (
                np.diff(
                    frequencies[pairs] << 32 | pairs * _HASH_MULTIPLIER & 0xFFFFFFFF
                )
                * overlaps
            )
            is_selected = frequencies > 1
            is_selected[pairs[:-1][priority_diffs > 0]] = is_selected[
                pairs[1:][priority_diffs < 0]
            ] = False

            is_replaced = is_counted & is_selected[pairs]
            if is_selected.any():
                yield self._replace(
                    right_starts[is_replaced][np.argsort(pairs[is_replaced])],
                    frequencies[is_selected],
                )
            right_starts = right_starts[~is_replaced & (frequencies[pairs] > 1)]

    def join_the_rest(self) -> Iterator[Rules]:
        """Merge each text's remaining symbols pairwise, level by level. Each resulting rule is used once."""
        starts = np.flatnonzero(self._is_start)
        while (
            is_right := _positions_in_chains(np.diff(self._owners[starts]) == 0) % 2
            == 1
        ).any():
            yield self._replace(starts[is_right], np.ones(is_right.sum(), np.int64))
            starts = starts[~is_right]

    def _replace(self, right_starts: np.ndarray, n_uses: np.ndarray) -> Rules:
        starts = self._before[right_starts]
        ends = self._after[right_starts]
        rule_offsets = lengths_to_offsets(n_uses)[:-1]
        self._symbols[starts] = np.repeat(
            np.arange(len(n_uses)) + self._n_symbols, n_uses
        )
        self._after[starts], self._before[ends], self._is_start[right_starts] = (
            ends,
            starts,
            False,
        )
        self._n_symbols += len(n_uses)
        return Rules(
            (right_starts - starts)[rule_offsets],
            (ends - starts)[rule_offsets],
            n_uses,
            starts,
        )


def _positions_in_chains(is_linked: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its chain, where ``is_linked[i]`` links ``i + 1`` to ``i``."""
    positions = np.arange(len(is_linked) + 1)
    return positions - np.maximum.accumulate(positions * np.append(True, ~is_linked))
