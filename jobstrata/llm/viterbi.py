"""Streaming Viterbi tokenization of characters into vocabulary pieces.

Each character boundary stores the last piece of the best path to it, whose length is the backpointer. A boundary is
active only if an unfinished piece may start there, so active boundaries lie within the maximum piece length of the end.
Once the paths back from all of them converge, later input cannot change the pieces before that point, so those pieces
are emitted and dropped from the buffer.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import batched, pairwise

UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 400_000

# State at a boundary: the best path's last piece and score, and the text's suffixes that are prefixes of some piece.
Backpointer = tuple[str, float, list[str]]
_START: Backpointer = ("", 0.0, [])


class BoundedCache(dict):
    """A memoization cache that computes values on a miss, clearing itself first if it holds ``max_size`` entries."""

    def __init__(self, compute: Callable, max_size: int):
        self.compute, self.most = compute, max_size

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class UnigramLattice:
    """Viterbi search for the segmentation with the highest total piece score under a unigram model.

    An out-of-vocabulary character becomes its own piece, with a penalty. Ties go to the path with the longer last piece.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self._beginnings = {
            piece[:end] for piece in scores for end in range(2, len(piece) + 1)
        }
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path, each soon after it becomes final."""
        backpointers, next_check = [_START], 0
        for batch in batched(characters, self.longest):
            self._advance(backpointers, batch)
            if len(backpointers) > next_check:
                convergence_point = _find_convergence_point(backpointers)
                yield from _backtrack(convergence_point, backpointers)
                del backpointers[:convergence_point]
                next_check = 2 * len(backpointers)
        yield from _backtrack(len(backpointers) - 1, backpointers)

    def pieces_of_each(self, words: Iterable[str]) -> Iterator[Iterable[str]]:
        """Yield :meth:`pieces` for each word. Successive short words reuse the search state of their common prefix."""
        backpointers, prefix = [_START], ""
        for word in words:
            if len(word) > self.longest:
                yield self.pieces(word)
                continue
            while not word.startswith(prefix):
                prefix = prefix[:-1]
            del backpointers[len(prefix) + 1 :]
            self._advance(backpointers, word[len(prefix) :])
            prefix = word
            yield _backtrack(len(word), backpointers)

    def _advance(
        self, backpointers: list[Backpointer], characters: Iterable[str]
    ) -> None:
        prefixes, suffixes = self._beginnings, backpointers[-1][2]
        for character in characters:
            suffixes = [
                extended
                for suffix in suffixes
                if (extended := suffix + character) in prefixes
            ]
            suffixes.append(character)
            backpointers.append(self._arrive(suffixes, backpointers))

    def _arrive(
        self, suffixes: list[str], backpointers: list[Backpointer]
    ) -> Backpointer:
        """Return the best backpointer for the new boundary, choosing among ``suffixes`` (sorted longest first)."""
        candidates = (
            (
                piece,
                backpointers[-len(piece)][1]
                + self.scores.get(piece, self._unknown_score),
                suffixes,
            )
            for piece in suffixes
            if len(piece) == 1 or piece in self.scores
        )
        return max(candidates, key=lambda candidate: candidate[1])


class BpeLattice(UnigramLattice):
    """Search for the byte-pair encoding (BPE) segmentation, treating scores only as merge priorities.

    A sequence of pieces is the BPE result if and only if every adjacent pair, encoded alone, yields that same pair
    (Berglund and van der Merwe, 2023). A transition therefore scores 0 for such a pair and minus infinity otherwise.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__(scores)
        self._histories = BoundedCache(self._history, PAIR_CACHE_SIZE)
        self._neighbours = BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)

    def _arrive(
        self, suffixes: list[str], backpointers: list[Backpointer]
    ) -> Backpointer:
        for piece in suffixes:
            if (
                len(piece) == 1
                or piece in self.scores
                and self._neighbours[backpointers[-len(piece)][0], piece]
            ):
                break
        return piece, 0.0, suffixes

    def _history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return (first part, last part, next merge score) per merge step, or None if BPE cannot form the piece."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -math.inf:
                return None
            steps.append((parts[0], parts[-1], scores[best_index]))
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]
        return [*steps, (piece, piece, -math.inf)]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check that no merge crosses between two pieces by replaying their merges, highest score and leftmost first."""
        left = self._histories[pair[0]]
        right = self._histories[pair[1]]
        if right is None or not pair[0]:
            return right is not None
        left_index = right_index = 0
        while True:
            (_, left_tail, left_score), (right_head, _, right_score) = (
                left[left_index],
                right[right_index],
            )
            cross_score = self.scores.get(left_tail + right_head, -math.inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1


def _find_convergence_point(backpointers: list[Backpointer]) -> int:
    """Return the last boundary shared by the best paths to all active boundaries."""
    end = len(backpointers) - 1
    active = {end, *(end - len(suffix) for suffix in backpointers[end][2])}
    while len(active) > 1:
        active.remove(last := max(active))
        active.add(last - len(backpointers[last][0]))
    return active.pop()


def _backtrack(boundary: int, backpointers: list[Backpointer]) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary][0])
        boundary -= len(pieces[-1])
    return pieces[::-1]
