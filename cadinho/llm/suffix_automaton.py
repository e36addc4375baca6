"""A word-level generalized suffix automaton that tracks the first document containing each substring."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from cadinho.llm.words import TokenizedTexts


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored as flat arrays. Transition `i` goes from `sources[i]` to `targets[i]` on `symbols[i]`.

    Each state stores the length of its longest substring, its suffix link, and the smallest id of a document that
    contains it. There are fewer than two states and three transitions per word.
    """

    vocabulary: pa.Array
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    lengths: np.ndarray
    links: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def of(cls, doc_ids: Sequence[int], passages: TokenizedTexts) -> Self:
        """Build the automaton in ascending id order, so each state records the first document with its substrings."""
        transitions = [{}]
        lengths = [0]
        links = [-1]
        first_ids = [0]

        def add_state(
            outgoing: dict[int, int], length: int, link: int, first_id: int
        ) -> int:
            transitions.append(outgoing)
            lengths.append(length)
            links.append(link)
            first_ids.append(first_id)
            return len(transitions) - 1

        def get_or_clone_target(state: int, word: int) -> int:
            """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
            target = transitions[state][word]
            if lengths[target] == lengths[state] + 1:
                return target
            clone = add_state(
                transitions[target].copy(),
                lengths[state] + 1,
                links[target],
                first_ids[target],
            )
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word], state = clone, links[state]
            links[target] = clone
            return clone

        for doc_id, passage_index in sorted(zip(doc_ids, range(len(passages)))):
            last = 0
            for word in passages[passage_index].tolist():
                if word in transitions[last]:
                    last = get_or_clone_target(last, word)
                    continue
                state, last = last, add_state({}, lengths[last] + 1, 0, doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word], state = last, links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, word)
        return cls(
            passages.vocabulary,
            np.repeat(
                np.arange(len(transitions), dtype=np.int32), list(map(len, transitions))
            ),
            np.array([word for outgoing in transitions for word in outgoing], np.int32),
            np.array(
                [target for outgoing in transitions for target in outgoing.values()],
                np.int32,
            ),
            np.array(lengths, np.int32),
            np.array(links, np.int32),
            np.array(first_ids, np.int64),
        )

    def matching_statistics(
        self, doc_ids: Sequence[int], passages: TokenizedTexts
    ) -> np.ndarray:
        """Return the length of the longest match ending at each word, considering only documents with a smaller id."""
        passages = passages.recoded(self.vocabulary)
        stride = len(self.vocabulary) + 1
        transitions = dict(
            zip(
                (self.sources.astype(np.int64) * stride + self.symbols).tolist(),
                self.targets.tolist(),
            )
        )
        lengths = self.lengths.tolist()
        links = self.links.tolist()
        first_ids = self.first_ids.tolist()
        match_lengths = []
        for passage_index, doc_id in enumerate(doc_ids):
            state = match_length = 0
            for word in passages[passage_index].tolist():
                while True:
                    target = transitions.get(state * stride + word)
                    if target and first_ids[target] < doc_id:
                        state, match_length = target, match_length + 1
                        break
                    if not state:
                        break
                    state = links[state]
                    match_length = lengths[state]
                match_lengths.append(match_length)
        return np.array(match_lengths, np.int64)
