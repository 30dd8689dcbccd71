"""Minimal acceptors of word lists, and their composition with a one-edit transducer.

Minimisation runs bottom-up with a state register, following Revuz, "Minimisation of Acyclic
Deterministic Automata in Linear Time" (1992). Operations are vectorised over all paths at the same depth.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendweave.llm.tasks import offsets_of, concat_ranges
from trendweave.llm.words import to_utf8_bytes

# A character's label is its code point plus one. Every word ends with END, which leads to the single final state.
END, FINAL = 0, 0

_LABEL_BITS = 21
_ARC_BYTES = 3 * np.dtype(np.int32).itemsize


@dataclass(frozen=True)
class Acceptor:
    """A minimal deterministic acceptor of several word lists, with one initial state per list.

    A word's ID is the ID of its list's first word plus the sum of ``skipped`` over the arcs on its path.

    Attributes:
        initial: One column per list, holding its initial state and the ID of its first word.
        bounds: Arc offsets. State s has the arcs from ``bounds[s]`` up to ``bounds[s + 1]``, sorted by label.
    """

    initial: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, list_starts: np.ndarray) -> Acceptor:
        """Build an acceptor from lists beginning at ``list_starts``, each deduplicated and sorted by code point."""
        lengths = pc.utf8_length(words).to_numpy()
        labels = np.full((len(words), lengths.max() + 1), END, np.int32)
        code_points = np.frombuffer(
            to_utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        labels[np.arange(labels.shape[1]) < lengths[:, None]] = code_points + 1
        # A word only adds trie arcs beyond its common prefix with the previous word.
        prefix_lengths = np.append(0, (labels[1:] != labels[:-1]).argmax(axis=1))
        prefix_lengths[list_starts] = -1

        register = pa.array([b""], pa.large_binary())
        states = np.full(len(words), FINAL)
        for depth in reversed(range(labels.shape[1])):
            word_ids = np.flatnonzero((prefix_lengths <= depth) & (depth <= lengths))
            bounds = np.append(
                np.flatnonzero(prefix_lengths[word_ids] < depth), len(word_ids)
            )
            first_word_ids = word_ids[bounds[:-1]]
            arcs = np.column_stack(
                [
                    labels[word_ids, depth],
                    states[word_ids],
                    word_ids - first_word_ids.repeat(np.diff(bounds)),
                ]
            )
            # Merge nodes with identical arcs into one state.
            buffers = [
                None,
                pa.py_buffer(bounds * _ARC_BYTES),
                pa.py_buffer(arcs.astype(np.int32).tobytes()),
            ]
            nodes = pa.Array.from_buffers(
                pa.large_binary(), len(first_word_ids), buffers
            )
            encoded = pa.concat_arrays([register, nodes]).dictionary_encode()
            states[first_word_ids], register = (
                encoded.indices.to_numpy()[len(register) :],
                encoded.dictionary,
            )

        arc_bytes, sizes = to_utf8_bytes(register)
        arcs = arc_bytes.view(np.int32).reshape(-1, 3).T.astype(np.int64, order="C")
        return cls(
            np.stack([states[list_starts], list_starts]),
            offsets_of(sizes // _ARC_BYTES),
            *arcs,
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _keys(self) -> np.ndarray:
        return (
            np.arange(len(self)).repeat(np.diff(self.bounds)) << _LABEL_BITS
            | self.labels
        )

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs and, for each, the index of its source state in ``states``."""
        degrees = self.bounds[states + 1] - self.bounds[states]
        return concat_ranges(self.bounds[states], degrees), np.arange(
            len(states)
        ).repeat(degrees)

    def arcs_labelled(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``arcs_from``, but return only each state's arc with the given label, if it exists."""
        lookup_keys = states << _LABEL_BITS | labels
        arcs = np.searchsorted(self._keys[:-1], lookup_keys)
        matches = np.flatnonzero(self._keys[arcs] == lookup_keys)
        return arcs[matches], matches

    def follow(
        self, arcs: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the arcs' target states and the updated partial word IDs."""
        return self.targets[arcs], word_ids + self.skipped[arcs]


# Each path through the composition is a column of four values: the input state and partial word ID, then
# the output state and partial word ID. Each type of transducer arc has its own function to extend paths.


def _copy_label(acceptor: Acceptor, paths: np.ndarray) -> np.ndarray:
    """Read any label and write it unchanged."""
    input_arcs, path_indices = acceptor.arcs_from(paths[0])
    output_arcs, matches = acceptor.arcs_labelled(
        paths[2, path_indices], acceptor.labels[input_arcs]
    )
    path_indices = path_indices[matches]
    return np.stack(
        [
            *acceptor.follow(input_arcs[matches], paths[1, path_indices]),
            *acceptor.follow(output_arcs, paths[3, path_indices]),
        ]
    )


def _substitute_char(acceptor: Acceptor, paths: np.ndarray) -> np.ndarray:
    """Read a character and write one with a higher code point."""
    input_arcs, output_arcs, path_indices = _differing_arcs(acceptor, paths)
    is_valid = (END < acceptor.labels[input_arcs]) & (
        acceptor.labels[input_arcs] < acceptor.labels[output_arcs]
    )
    input_arcs = input_arcs[is_valid]
    output_arcs = output_arcs[is_valid]
    path_indices = path_indices[is_valid]
    return np.stack(
        [
            *acceptor.follow(input_arcs, paths[1, path_indices]),
            *acceptor.follow(output_arcs, paths[3, path_indices]),
        ]
    )


def _insert_char(acceptor: Acceptor, paths: np.ndarray) -> np.ndarray:
    """Write a character, then copy a label. The two must differ, to avoid duplicate paths for doubled letters."""
    input_arcs, inserted_arcs, path_indices = _differing_arcs(acceptor, paths)
    states, word_ids = acceptor.follow(inserted_arcs, paths[3, path_indices])
    output_arcs, matches = acceptor.arcs_labelled(states, acceptor.labels[input_arcs])
    return np.stack(
        [
            *acceptor.follow(input_arcs[matches], paths[1, path_indices[matches]]),
            *acceptor.follow(output_arcs, word_ids[matches]),
        ]
    )


def _differing_arcs(
    acceptor: Acceptor, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all pairs of input arc and non-END output arc with different labels, and their path indices."""
    input_arcs, path_indices = acceptor.arcs_from(paths[0])
    output_arcs, input_indices = acceptor.arcs_from(paths[2, path_indices])
    is_valid = (
        acceptor.labels[output_arcs] != acceptor.labels[input_arcs][input_indices]
    ) & (acceptor.labels[output_arcs] != END)
    return (
        input_arcs[input_indices[is_valid]],
        output_arcs[is_valid],
        path_indices[input_indices[is_valid]],
    )


_State = Enum("_State", "UNEDITED EDITED")

# Transition table mapping each state to its (arc, target state) pairs. EDITED is the accepting state. Deletion and
# substitution with a lower code point are omitted: they invert these edits and would only yield duplicate pairs.
_ONE_EDIT_TRANSDUCER = {
    _State.UNEDITED: (
        (_copy_label, _State.UNEDITED),
        (_substitute_char, _State.EDITED),
        (_insert_char, _State.EDITED),
    ),
    _State.EDITED: ((_copy_label, _State.EDITED),),
}


def one_edit_pairs(acceptor: Acceptor) -> np.ndarray:
    """Find word pairs at edit distance 1 within each list by composing acceptor, transducer and acceptor.

    Returns one column of two word IDs per distinct pair, shorter word first, with ties in code point
    order. Composed states are expanded lazily, so dead ends incur no further work.
    """
    frontier, accepted = {
        _State.UNEDITED: np.vstack([acceptor.initial, acceptor.initial])
    }, []
    while any(paths.size for paths in frontier.values()):
        next_frontier = defaultdict(list)
        for state, paths in frontier.items():
            for extend, target in _ONE_EDIT_TRANSDUCER[state]:
                next_frontier[target].append(extend(acceptor, paths))
        frontier = {state: np.hstack(parts) for state, parts in next_frontier.items()}
        edited_paths = frontier[_State.EDITED]
        accepted.append(edited_paths[1::2, edited_paths[0] == FINAL])
    return np.hstack(accepted)
