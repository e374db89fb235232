"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA"
(2024). Arcs are labelled with tokens and every state is accepting. The initial DFA has one state
with a self-loop per byte. Each merge ``left + right -> merged`` is then applied in order:

1. for every path ``left, right``, add a ``merged`` arc between the same two states;
2. redirect the ``left`` arcs to a new copy of their target state that has no ``right`` arc.

A dense state-by-token transition table would have billions of cells. However, all arcs for a token
share one target state, and a merged token has an arc wherever its left token had one at merge time.
Columns are therefore ordered so that each token is followed by its descendants, the tokens that
later extend it. Each merge then removes one contiguous column range, and a state's row is stored
as a short list of these gaps.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np

from martwright.llm.word_batches import NO_TOKEN, LabelTrie, WordBatch

Merge = tuple[int, int, int]
Gaps = tuple[int, ...]

START_STATE = 0


class TokenAutomaton:
    """A tokenization DFA built from a BPE merge list.

    ``labels`` holds the bytes of each token id, ``alphabet`` the ids of the 256 single bytes, and
    ``merges`` the ``(left, right, merged)`` ids in priority order. ``targets`` maps each token to
    the target state of its arcs.
    """

    def __init__(
        self, labels: Sequence[bytes], alphabet: Sequence[int], merges: Sequence[Merge]
    ):
        columns, rows = _apply_gadgets(len(labels), alphabet, merges)
        self._columns = np.array([*columns, 0])
        self._lengths = np.array([*map(len, labels), 0])
        self._trie = LabelTrie({token: labels[token] for token in rows}, len(labels))

        # Deduplicate states with identical transition rows.
        states: dict[Gaps, int] = {(): START_STATE}
        self.targets = np.full(len(labels) + 1, START_STATE)
        for token, row in rows.items():
            self.targets[token] = states.setdefault(row, len(states))
        self._gaps = np.concatenate(
            [
                np.array(row, np.int64) + state * len(self._columns)
                for row, state in states.items()
            ]
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Check whether each state has an arc for its token, i.e. the cell is outside all gaps."""
        cells = states * len(self._columns) + self._columns[tokens]
        return self._gaps.searchsorted(cells, side="right") & 1 == 0

    def encode(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words``, returning the flattened token ids and the token count per word.

        The search is vectorized across words. Each word tries its longest matching token first and
        backtracks when no candidates remain. At most one path reaches any offset, so a dead end is
        never revisited and the search runs in linear time.
        """
        batch = WordBatch.of(
            np.frombuffer(b"".join(words), np.uint8), list(map(len, words))
        )
        longest_matches = self._trie.longest_at(batch.symbols)
        backpointers = np.full(len(longest_matches), NO_TOKEN, np.int32)

        offsets = batch.starts
        ends = batch.ends
        tokens = longest_matches[batch.starts]
        while len(active := np.flatnonzero(offsets < ends)):
            offsets = offsets[active]
            ends = ends[active]
            tokens = tokens[active]
            previous_tokens = backpointers[offsets]
            must_backtrack = tokens == NO_TOKEN
            can_advance = (
                self.has_arc(self.targets[previous_tokens], tokens) & ~must_backtrack
            )

            backpointers[offsets[must_backtrack]] = NO_TOKEN
            tokens = np.where(must_backtrack, previous_tokens, tokens)
            offsets = offsets + self._lengths[tokens] * (
                can_advance.astype(int) - must_backtrack
            )
            backpointers[offsets[can_advance]] = tokens[can_advance]
            tokens = np.where(
                can_advance, longest_matches[offsets], self._trie.shorter[tokens]
            )

        on_path = backpointers != NO_TOKEN
        return backpointers[on_path], np.add.reduceat(on_path, batch.starts, dtype=int)


def _apply_gadgets(
    n_tokens: int, alphabet: Sequence[int], merges: Sequence[Merge]
) -> tuple[list[int], dict[int, Gaps]]:
    """Return each token's column index and the target state's row for each reachable token."""
    _validate_merges(alphabet, merges)
    subtree_size = [1] * n_tokens
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]

    # The range [columns[t], ends[t]) covers token t and its descendants from pending merges.
    columns = [0] * n_tokens
    ends = [0] * n_tokens
    next_column = 0
    for token in alphabet:
        columns[token] = next_column
        ends[token] = next_column = next_column + subtree_size[token]

    rows: dict[int, Gaps] = dict.fromkeys(alphabet, ())
    for left, right, merged in merges:
        if (
            left not in rows
            or right not in rows
            or bisect_right(rows[left], columns[right]) % 2
        ):
            continue  # Earlier merges prevent these two tokens from ever being adjacent.
        rows[merged] = rows[right]
        rows[left] = _with_gap(rows[left], columns[right], ends[right])
        ends[merged] = ends[left]
        columns[merged] = ends[left] = ends[left] - subtree_size[merged]
    return columns, rows


def _with_gap(gaps: Gaps, start: int, end: int) -> Gaps:
    """Merge an interval into ``gaps``, a sorted tuple of alternating start and end bounds."""
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    start_bound = () if lo % 2 else (start,)
    end_bound = () if hi % 2 else (end,)
    return gaps[:lo] + start_bound + end_bound + gaps[hi:]


def _validate_merges(alphabet: Sequence[int], merges: Sequence[Merge]) -> None:
    known_tokens = set(alphabet)
    for rank, (left, right, merged) in enumerate(merges):
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"Merge {rank} does not make a new token from two earlier ones"
            )
        known_tokens.add(merged)
