"""Subword segmentation with a Viterbi search that reuses work across common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The search keeps one node per
character of the current word, holding the best path to that position. For the next word, it drops
the nodes beyond the common prefix and searches only the remaining characters.

Under a unigram model, a path's score is the sum of its piece scores. Byte-pair encoding (BPE) has
no additive score, but its output is the unique path on which every pair of adjacent pieces is
compatible: encoding their concatenation yields the same two pieces (Berglund and van der Merwe,
2023). Each BPE transition is therefore either valid or invalid, and the same search reproduces the
output of the merge algorithm exactly.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from math import inf

# A unigram model scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHE_ENTRIES = 1 << 18

# The best path to a trie node, as (last piece, backpointer to the node before it, path score).
Node = tuple[str, "Node | None", float]


class SharedPrefixViterbi:
    """A Viterbi segmenter over a scored vocabulary; each unknown character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores = scores
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._unknown_score = min(scores.values(), default=0) - UNKNOWN_PENALTY
        self._best_step = self._allowed_step if is_bpe else self._likeliest_step
        self._endings = _BoundedCache(self._find_endings)
        self._apart = _BoundedCache(self._stay_apart)
        self._merges = _BoundedCache(self._list_merges)

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. This is fastest when `words` is sorted."""
        path: list[Node] = [("", None, 0.0)]
        # For each node, the longest suffix of the text so far that is a prefix of some piece.
        suffixes, prev_word = [""], ""
        suffix_cache = self._endings
        best_step = self._best_step
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :], suffixes[prefix_len + 1 :]
            suffix = suffixes[-1]
            for char in word[prefix_len:]:
                suffix, candidates = suffix_cache[suffix + char]
                suffixes.append(suffix)
                path.append(best_step(path, candidates))

            reversed_pieces, (piece, prev_node, _) = [], path[-1]
            while prev_node:
                reversed_pieces.append(piece)
                piece, prev_node, _ = prev_node
            yield reversed_pieces[::-1]
            prev_word = word

    def _likeliest_step(self, path: list[Node], candidates: list[str]) -> Node:
        best = ("", None, -inf)
        for piece in candidates:
            prev_node = path[-len(piece)]
            score = prev_node[2] + self._scores.get(piece, self._unknown_score)
            if score > best[2]:
                best = piece, prev_node, score
        return best

    def _allowed_step(self, path: list[Node], candidates: list[str]) -> Node:
        # Exactly one transition is valid, so the last (single-character) candidate needs no check.
        for piece in candidates:
            prev_node = path[-len(piece)]
            if len(piece) == 1 or self._apart[prev_node[0], piece]:
                return piece, prev_node, 0.0

    def _find_endings(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that prefixes a piece, and all suffix pieces, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        longest_match = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        return longest_match, [
            suffix for suffix in suffixes if len(suffix) == 1 or suffix in self._scores
        ]

    def _list_merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Run BPE on a piece; return (first symbol, last symbol, next merge score) per step."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            steps.append(
                (symbols[0], symbols[-1], best_score := max(scores, default=-inf))
            )
            if best_score == -inf:
                return steps
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Replay two pieces' merges; return whether both form with no merge across the boundary."""
        left, right = pair
        right_steps = self._merges[right]
        if not left or right_steps[-1][0] != right:
            return right_steps[-1][0] == right
        left_steps, i, j = self._merges[left], 0, 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(last + first, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                j += 1
            elif left_score > -inf:
                i += 1
            else:
                return True


class _BoundedCache(dict):
    """A memoization cache for a single-argument function that clears itself when full."""

    def __init__(self, compute):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value
