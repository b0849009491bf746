"""Optimal segmentation of words into subword pieces in a single pass over their characters."""

import re
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import cache, lru_cache, partial
from itertools import pairwise
from math import inf

# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0

# One entry per BPE step: the score of the next merge, and the first and last symbols before it is applied.
_MergeSteps = list[tuple[float, str, str]]


class PieceAutomaton:
    """An Aho-Corasick automaton. State 0 is the root, and every other state represents a prefix of a piece."""

    def __init__(self, pieces: Mapping[str, float]) -> None:
        self.moves: list[dict[str, int]] = [{}]
        # The piece that each state represents, or "" for non-terminal states.
        self.piece = [""]
        for piece in pieces:
            state = 0
            for character in piece:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.piece.append("")
            self.piece[state] = piece

        # Failure links point to the longest proper suffix that is a state, output links to the longest that is a piece.
        self.failure, self.output = [0] * len(self.moves), [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            parent = queue.popleft()
            for character, state in self.moves[parent].items():
                suffix = self.failure[state] = self.step(
                    self.failure[parent], character
                )
                self.output[state] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(state)

    def step(self, state: int, character: str) -> int:
        """Return the next state after reading ``character``."""
        while state and character not in self.moves[state]:
            state = self.failure[state]
        return self.moves[state].get(character, 0)


class PieceLattice:
    """Viterbi search over the pieces that the automaton matches at each position.

    In a unigram model, scores are log probabilities and any piece may follow any other. In a BPE model
    (``merging``), scores only rank the merges, so maximizing their sum does not give the BPE encoding. A segmentation
    is the BPE encoding if and only if BPE reproduces each adjacent pair, so only those transitions are allowed.

    ``reserved`` pieces are split out before the search by leftmost-longest matching and are never merged.
    """

    def __init__(
        self, scores: Mapping[str, float], merging: bool, reserved: Collection[str] = ()
    ) -> None:
        self._scores, self._merging = scores, merging
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        reserved_pattern = "|".join(
            map(re.escape, sorted(reserved, key=len, reverse=True))
        )
        self._set_apart = re.compile(f"({reserved_pattern})") if reserved else None
        self._automaton = PieceAutomaton(scores)
        self._may_follow = lru_cache(maxsize=2**16)(
            partial(
                _is_valid_bpe_pair, scores, cache(partial(_compute_merge_steps, scores))
            )
        )

    def divide(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the best segmentation of each word. An out-of-vocabulary character becomes its own piece.

        Search state is reused for the prefix shared with the previous word, so sorted input is fastest.
        """
        return (
            self._search_between_reserved(words)
            if self._set_apart
            else self._search(words)
        )

    def _search_between_reserved(self, words: Iterable[str]) -> Iterator[list[str]]:
        splits = list(map(self._set_apart.split, words))
        segmentations = self._search(span for split in splits for span in split[::2])
        for split in splits:
            pieces = next(segmentations)
            for reserved in split[1::2]:
                pieces += [reserved, *next(segmentations)]
            yield pieces

    def _search(self, words: Iterable[str]) -> Iterator[list[str]]:
        previous_word = ""
        states = [0]
        best_scores = [0.0]
        last_pieces = [""]
        for word in words:
            prefix_len = 0
            for character, previous_character in zip(word, previous_word, strict=False):
                if character != previous_character:
                    break
                prefix_len += 1
            del (
                states[prefix_len + 1 :],
                best_scores[prefix_len + 1 :],
                last_pieces[prefix_len + 1 :],
            )
            self._extend(word[prefix_len:], states, best_scores, last_pieces)
            previous_word, pieces, end = word, [], len(word)
            while end:
                pieces.append(last_pieces[end])
                end -= len(last_pieces[end])
            yield pieces[::-1]

    def _extend(
        self,
        characters: str,
        states: list[int],
        best_scores: list[float],
        last_pieces: list[str],
    ) -> None:
        """Run the Viterbi forward pass, appending the automaton state, best score and last piece at each position."""
        automaton = self._automaton
        transitions = automaton.moves
        failure = automaton.failure
        state_pieces = automaton.piece
        output = automaton.output
        scores = self._scores
        merging = self._merging
        is_valid_pair = self._may_follow
        state = states[-1]
        for end, character in enumerate(characters, len(states)):
            while state and character not in transitions[state]:
                state = failure[state]
            state = transitions[state].get(character, 0)
            match = state if state_pieces[state] else output[state]
            best_score, best_piece = -inf, character
            while match:
                piece = state_pieces[match]
                start = end - len(piece)
                score = best_scores[start] + scores[piece]
                if score > best_score and (
                    not merging or is_valid_pair(last_pieces[start], piece)
                ):
                    best_score, best_piece = score, piece
                    if merging:
                        # A prefix has exactly one BPE encoding, so no other piece can be valid here.
                        break
                match = output[match]
            if character not in scores and (
                best_score == -inf
                or not merging
                and best_scores[-1] + self._unknown_score > best_score
            ):
                best_score = best_scores[-1] + self._unknown_score
                best_piece = character
            best_scores.append(best_score)
            last_pieces.append(best_piece)
            states.append(state)


def _is_valid_bpe_pair(
    scores: Mapping[str, float],
    merges_of: Callable[[str], _MergeSteps],
    left: str,
    right: str,
) -> bool:
    """Return whether BPE encodes ``left + right`` as exactly these two pieces. Assumes ``left`` encodes to itself.

    Each side merges independently in score order, unless a merge across the boundary takes priority.
    """
    if not (right_merges := merges_of(right)) or not left:
        return bool(right_merges)
    left_merges = merges_of(left)
    left_step = 0
    right_step = 0
    while True:
        (left_score, _, left_symbol), (right_score, right_symbol, _) = (
            left_merges[left_step],
            right_merges[right_step],
        )
        if left_score < scores.get(left_symbol + right_symbol, -inf) >= right_score:
            return False
        if left_score < right_score:
            right_step += 1
        elif left_score > -inf:
            left_step += 1
        else:
            return True


def _compute_merge_steps(scores: Mapping[str, float], piece: str) -> _MergeSteps:
    """Return the BPE steps that build ``piece`` (best pair first, leftmost on ties), or [] if it is unreachable."""
    symbols, steps = list(piece), []
    while True:
        pair_scores = [
            scores.get(first + second, -inf) for first, second in pairwise(symbols)
        ]
        steps.append(
            (best_score := max(pair_scores, default=-inf), symbols[0], symbols[-1])
        )
        if best_score == -inf:
            return steps if len(symbols) == 1 else []
        merge_idx = pair_scores.index(best_score)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
