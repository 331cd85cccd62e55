"""A word-level suffix automaton over a set of passages, stored in flat, serializable arrays.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

import io
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from typing import Self

import numpy as np

from wakeledger.operators.in_task import runs_in_task

# Reserved symbols for the end of a passage and for out-of-vocabulary words.
_SEPARATOR, _UNKNOWN = 0, -1


@runs_in_task
@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that recognizes every word sequence occurring within a passage.

    ``words`` is the space-separated vocabulary. ``edges`` holds the sorted transition keys,
    ``state << 32 | symbol``, and ``targets`` their target states. For each state, ``lengths`` holds
    the length of its longest sequence, ``links`` its suffix link, and ``origins`` the smallest id
    of a document containing its sequences.
    """

    words: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    lengths: np.ndarray
    links: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> Self:
        """Build an automaton from ``(doc_id, text)`` pairs, in time linear in the word count."""
        vocabulary: dict[bytes, int] = {}
        symbols, origins = [], []
        for doc_id, text in sorted(passages):
            symbols += [
                vocabulary.setdefault(word, len(vocabulary) + 1)
                for word in text.split()
            ]
            symbols.append(_SEPARATOR)
            origins += [doc_id] * (len(symbols) - len(origins))

        transitions, lengths, links, origins = _build_states(symbols, origins)
        states = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
        edges = states << 32 | np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges)
        return cls(
            np.frombuffer(b" ".join(vocabulary), np.uint8),
            edges[order],
            targets[order],
            np.array(lengths, np.int32),
            np.array(links, np.int32),
            np.array(origins, np.int64),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize an automaton produced by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the automaton to bytes."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def matching_statistics(
        self, texts: Sequence[bytes], doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each word of each text.

        Only matches in documents with a smaller id count. Rows are zero-padded, and the traversal
        is vectorized across all texts.
        """
        symbols = self._symbols(texts)
        statistics = np.zeros(symbols.shape, np.int32)
        state, length = np.zeros((2, len(texts)), np.int64)
        for position, symbol in enumerate(symbols.T):
            is_known = symbol != _UNKNOWN
            state[~is_known] = length[~is_known] = 0
            pending = np.flatnonzero(is_known)
            while len(pending):
                edge_keys = state[pending] << 32 | symbol[pending]
                edge_idx = np.minimum(
                    np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
                )
                target = self.targets[edge_idx]
                is_match = (self.edges[edge_idx] == edge_keys) & (
                    self.origins[target] < doc_ids[pending]
                )
                state[pending[is_match]] = target[is_match]
                length[pending[is_match]] += 1
                pending = pending[~is_match & (state[pending] > 0)]
                state[pending] = self.links[state[pending]]
                length[pending] = self.lengths[state[pending]]
            statistics[:, position] = length
        return statistics

    def _symbols(self, texts: Sequence[bytes]) -> np.ndarray:
        vocabulary = {
            word: word_id
            for word_id, word in enumerate(self.words.tobytes().split(), 1)
        }
        tokenized = [text.split() for text in texts]
        word_counts = np.array([len(words) for words in tokenized], np.int64)
        symbols = np.full((len(texts), word_counts.max(initial=0)), _UNKNOWN)
        word_ids = map(vocabulary.get, chain.from_iterable(tokenized), repeat(_UNKNOWN))
        symbols[np.arange(symbols.shape[1]) < word_counts[:, None]] = np.fromiter(
            word_ids, np.int64
        )
        return symbols


def estimate_max_bytes(num_symbols: int, text_bytes: int) -> int:
    """Return an upper bound on the array bytes of automata over this many words and separators.

    Each symbol adds at most two 16-byte states and three 12-byte edges.
    """
    return (2 * 16 + 3 * 12) * num_symbols + text_bytes


def _build_states(
    symbols: list[int], symbol_origins: list[int]
) -> tuple[list, list, list, list]:
    """Run the online construction; return each state's transitions, length, link and origin.

    State n represents the prefix of n symbols. Cloned states are numbered after all prefix states.
    """
    lengths = list(range(len(symbols) + 1))
    transitions: list[dict[int, int]] = [{} for _ in lengths]
    links = [-1] + [0] * len(symbols)
    origins = [0, *symbol_origins]
    for new_state, symbol in enumerate(symbols, 1):
        transitions[new_state - 1][symbol] = new_state
        state = links[new_state - 1]
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, new_state))
            == new_state
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            continue
        clone = len(links)
        transitions.append(transitions[target].copy())
        lengths.append(lengths[state] + 1)
        links.append(links[target])
        origins.append(origins[target])
        links[new_state] = links[target] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, lengths, links, origins
