"""Deterministic finite-state transducers that process all input chunks in parallel.

A chunk's state map gives the exit state and emitted count for each possible entry state. Map composition
is associative, so a prefix scan recovers the actual state and cumulative count at every chunk
(Mytkowicz et al., "Data-parallel finite-state machines", 2014).
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass

import numpy as np

CHUNK_SIZE = 128
_WARMUP_LENGTH = 16
_MAX_TABLE_CELLS = 2**24


@dataclass(frozen=True)
class TransducerRun:
    """The transitions taken for an input, indexed as `moves[position in chunk, chunk]`, with counts and labels."""

    moves: np.ndarray
    emitted_before_chunk: np.ndarray
    emitted: np.ndarray
    label: np.ndarray

    def emitted_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the cumulative emitted count before each of the given positions."""
        chunk_idx, offsets = np.divmod(positions, CHUNK_SIZE)
        prefix_mask = np.arange(CHUNK_SIZE)[:, None] < offsets
        return self.emitted_before_chunk[chunk_idx] + (
            self.emitted[self.moves[:, chunk_idx]] * prefix_mask
        ).sum(axis=0)

    def labels(self) -> np.ndarray:
        """Return the transition label at each input position, followed by padding."""
        return self.label.take(self.moves).T.ravel()


class Transducer:
    """Table-driven transducer defined by `transition_fn(state, symbol) -> (next state, emitted count, label)`.

    Transitions are compiled lazily on first use, since few of the possible ones ever occur. If the table
    exceeds its size limit, it is cleared before the next run.
    """

    def __init__(
        self,
        start: Hashable,
        transition_fn: Callable[[Hashable, int], tuple[Hashable, int, int]],
        n_symbols: int,
    ):
        self._start = start
        self._step = transition_fn
        self._n_symbols = n_symbols
        self._clear()

    def _clear(self) -> None:
        self._states, self._numbers = [self._start], {self._start: 0}
        self._symbols, self._columns = [], np.full(self._n_symbols, -1, np.int16)
        self._table = np.zeros((16, 0), np.int32)
        self._target, self._emitted, self._label = self._transitions = np.zeros(
            (3, 16), np.int32
        )
        self._n_transitions = 1

    def run(self, symbols: np.ndarray) -> TransducerRun:
        """Run the transducer from the start state. `symbols` must not be empty."""
        if self._table.size > _MAX_TABLE_CELLS:
            self._clear()
        padded = np.pad(
            self._to_columns(symbols),
            (0, CHUNK_SIZE - len(symbols) % CHUNK_SIZE),
            "edge",
        )
        chunks = padded.reshape(-1, CHUNK_SIZE).T.copy()
        predicted_states = np.zeros(chunks.shape[1], np.int32)
        warmup_transitions = self._walk(
            chunks[-_WARMUP_LENGTH:, :-1], predicted_states[1:]
        )
        predicted_states[1:] = self._target[warmup_transitions[-1]]
        transitions = self._walk(chunks, predicted_states)

        entry_states, successors, counts = self._state_maps(
            chunks, predicted_states, transitions
        )
        successors, counts = compose_prefixes(successors[:-1], counts[:-1])
        mispredicted = np.flatnonzero(successors[:, 0]) + 1
        if len(mispredicted):
            transitions[:, mispredicted] = self._walk(
                chunks[:, mispredicted],
                entry_states[mispredicted, successors[mispredicted - 1, 0]],
            )
        return TransducerRun(
            transitions, np.r_[0, counts[:, 0]], self._emitted, self._label
        )

    def _state_maps(
        self, chunks: np.ndarray, predicted_states: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the entry state, successor slot in the next chunk, and emitted count for each chunk and slot.

        Slot 0 holds the state predicted from the symbols just before the chunk. Slots are added until every
        exit state of a chunk is an entry state of the next. Chunks with the same prediction share newly found
        entry states; otherwise, a long periodic input would be resolved one chunk at a time.
        """
        maps = np.stack(
            [
                predicted_states,
                self._target[transitions[-1]],
                self._emitted.take(transitions).sum(axis=0),
            ]
        )[:, :, None]
        successors = np.full((len(predicted_states), 1), -1)
        successors[-1] = 0
        while True:
            entry_states, exit_states, counts = maps
            last_slot = entry_states.shape[1] - 1
            successors[:-1][
                (successors[:-1] < 0)
                & (exit_states[:-1] == entry_states[1:, last_slot:])
            ] = last_slot
            chunk_idx, slot_idx = np.nonzero(successors < 0)
            if not len(chunk_idx):
                return entry_states, successors, counts
            missing_states = np.full(len(self._states), -1)
            missing_states[predicted_states[chunk_idx + 1]] = exit_states[
                chunk_idx, slot_idx
            ]
            rerun_idx = np.flatnonzero(missing_states[predicted_states] >= 0)
            rerun_transitions = self._walk(
                chunks[:, rerun_idx], missing_states[predicted_states[rerun_idx]]
            )
            new_slot = maps[:, :, 0].copy()
            new_slot[:, rerun_idx] = (
                missing_states[predicted_states[rerun_idx]],
                self._target[rerun_transitions[-1]],
                self._emitted[rerun_transitions].sum(axis=0),
            )
            matches = new_slot[1, :-1, None] == entry_states[1:]
            successors = np.c_[
                successors,
                np.r_[np.where(matches.any(axis=1), matches.argmax(axis=1), -1), 0],
            ]
            maps = np.dstack([maps, new_slot])

    def _walk(self, chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the transitions taken by each column of `chunks`, starting from its entry in `states`."""
        transitions = np.empty(chunks.shape, np.int32)
        for position, columns in enumerate(chunks):
            cells = states * len(self._symbols) + columns
            transition_ids = self._table.take(cells)
            if not transition_ids.all():
                for cell in set(cells[transition_ids == 0].tolist()):
                    self._compile(*divmod(cell, len(self._symbols)))
                transition_ids = self._table.take(cells)
            transitions[position] = transition_ids
            states = self._target.take(transition_ids)
        return transitions

    def _to_columns(self, symbols: np.ndarray) -> np.ndarray:
        columns = self._columns.take(symbols)
        if columns.min() >= 0:
            return columns
        new_symbols = np.unique(symbols[columns < 0]).tolist()
        self._symbols += new_symbols
        self._columns[self._symbols] = range(len(self._symbols))
        self._table = np.pad(self._table, ((0, 0), (0, len(new_symbols))))
        return self._columns.take(symbols)

    def _compile(self, state: int, column: int) -> None:
        next_state, emitted, label = self._step(
            self._states[state], self._symbols[column]
        )
        target = self._numbers.setdefault(next_state, len(self._states))
        if target == len(self._states):
            self._states.append(next_state)
        if target == len(self._table):
            self._table = np.pad(self._table, ((0, target // 2), (0, 0)))
        if self._n_transitions == len(self._target):
            resized = np.pad(self._transitions, ((0, 0), (0, self._n_transitions)))
            self._target, self._emitted, self._label = self._transitions = resized
        self._transitions[:, self._n_transitions] = target, emitted, label
        self._table[state, column] = self._n_transitions
        self._n_transitions += 1


def compose_prefixes(
    successors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose state maps 0 through k for every k, using a prefix scan with O(log n) vectorized steps."""
    successors = successors.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(successors):
        intermediate_slots = successors[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate_slots, axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], intermediate_slots, axis=1
        )
        stride *= 2
    return successors, counts
