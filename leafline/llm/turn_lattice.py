"""Find the minimum-cost edits that make conversation turns alternate, using a batched Viterbi algorithm.

A conversation is valid if its role initials match ``(s?(ua)+)?``, which a four-state automaton accepts.
The *backward costs* at a turn give the cost of the remaining conversation from each state. Edits depend only
on their differences, so a chunk of turns can be solved from any vector equal to the true one up to a constant.
"""

import numpy as np
import pyarrow as pa

from leafline.llm.texts import group_records_by_text, sizes_to_offsets

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# A turn is encoded as its role (plus TRUNCATED if truncated) or as UNUSABLE. END follows a conversation's last turn.
OTHER = 0
SYSTEM = 1
USER = 2
ASSISTANT = 3
TRUNCATED = 4
UNUSABLE = 8
END = 9

# Edit operations in tie-breaking order, and their initials.
DELETE, INSERT, KEEP, REROLE = range(4)
INITIALS = "DIKR"

DELETE_COST = 4
INSERT_COST = 3
REROLE_COST = 3
TRUNCATION_COST = 3

# The backward costs after a conversation's last turn.
CLOSING_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)

_INFINITE_COST = 1 << 40


def _build_edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the edit cost and next-state tables, indexed by symbol, state and edit."""
    costs = np.full((END + 1, len(STATES), len(INITIALS)), _INFINITE_COST)
    targets = np.zeros_like(costs)
    for symbol, state in np.ndindex(costs.shape[:2]):
        expected, next_state = (
            (ASSISTANT, AFTER_ASSISTANT) if state == AFTER_USER else (USER, AFTER_USER)
        )
        edits = {INSERT: (INSERT_COST, next_state)}
        if symbol != END:
            edits[DELETE] = DELETE_COST, state
        elif state in (START, AFTER_ASSISTANT):
            edits[KEEP] = 0, START
        if symbol < UNUSABLE:
            role = symbol % TRUNCATED
            penalty = TRUNCATION_COST * (symbol >= TRUNCATED)
            edits[KEEP if role == expected else REROLE] = (
                penalty + REROLE_COST * (role != expected),
                next_state,
            )
            if (role, state) == (SYSTEM, START):
                edits[KEEP] = penalty, AFTER_SYSTEM
        for edit, (cost, target) in edits.items():
            costs[symbol, state, edit], targets[symbol, state, edit] = cost, target
    return costs, targets


_COSTS, _TARGETS = _build_edit_tables()


def _build_transition_costs() -> np.ndarray:
    """Compute the minimum state-to-state cost of consuming each symbol, allowing any insertions before it."""
    costs = np.full((END + 1, len(STATES), len(STATES)), _INFINITE_COST)
    symbols, states = np.indices(costs.shape[:2])
    for edit in (DELETE, KEEP, REROLE):
        np.minimum.at(costs, (symbols, states, _TARGETS[..., edit]), _COSTS[..., edit])
    for _ in STATES:
        costs = np.minimum(costs, INSERT_COST + costs[symbols, _TARGETS[..., INSERT]])
    return costs


_TRANSITION_COSTS = _build_transition_costs()


def _backward_step(symbols: np.ndarray, costs: np.ndarray) -> np.ndarray:
    return (_TRANSITION_COSTS[symbols] + costs[:, None, :]).min(axis=2)


class ChunkBatch:
    """A batch of symbol chunks, with one backward-cost *slot* per turn and one for the end of each chunk."""

    def __init__(self, symbols: pa.ListArray):
        self.lengths = symbols.value_lengths().to_numpy()
        offsets = sizes_to_offsets(self.lengths + 1)
        self.firsts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.symbols = np.insert(
            symbols.flatten().to_numpy(), np.cumsum(self.lengths), END
        )

    def backward_costs(self, end_costs: np.ndarray) -> np.ndarray:
        """Compute the backward costs for every slot from the costs at the end of each chunk."""
        costs = np.empty((len(self.symbols), len(STATES)), np.int64)
        costs[self.ends] = end_costs
        slots, starts = self.ends, self.firsts
        while (active := slots > starts).any():
            slots, starts = slots[active] - 1, starts[active]
            costs[slots] = _backward_step(self.symbols[slots], costs[slots + 1])
        return costs

    def opening_costs(self, end_costs: np.ndarray) -> np.ndarray:
        """Return the backward costs at the start of each chunk, shifted to a minimum of zero."""
        costs = self.backward_costs(end_costs)[self.firsts]
        return costs - costs.min(axis=1, keepdims=True)

    def fix_up(
        self, end_costs: np.ndarray, guessed_end: np.ndarray, guessed_start: np.ndarray
    ) -> np.ndarray:
        """Compute ``opening_costs(end_costs)``, reusing the result ``guessed_start`` obtained from ``guessed_end``.

        A chunk's backward pass stops once the two vectors differ by a constant, as further steps preserve that.
        """
        start_costs, chunks, slots = (
            guessed_start.copy(),
            np.arange(len(self.ends)),
            self.ends,
        )
        actual, guessed = (
            np.broadcast_to(costs, start_costs.shape)
            for costs in (end_costs, guessed_end)
        )
        while len(chunks):
            unconverged = np.ptp(actual - guessed, axis=1) > 0
            done = slots == self.firsts[chunks]
            start_costs[chunks[done]] = actual[done] - actual[done].min(
                axis=1, keepdims=True
            )
            active = unconverged & ~done
            chunks, slots = chunks[active], slots[active] - 1
            actual, guessed = (
                _backward_step(self.symbols[slots], costs[active])
                for costs in (actual, guessed)
            )
        return start_costs

    def trace(
        self, costs: np.ndarray, entry_state: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each chunk's optimal edits starting from ``entry_state``, and its exit state.

        Each step takes the first edit that achieves the backward ``costs``, so ties go to the lexicographically
        smallest sequence of initials. An edit record holds its ``initial``, its ``cost``, the ``row`` of the chunk
        that it applies to or is inserted before, and the resulting ``state``.
        """
        slots = self.firsts.copy()
        states = np.broadcast_to(entry_state, self.firsts.shape).astype(np.int64)
        chunks = np.flatnonzero(self.lengths)
        steps = [np.empty((5, 0), np.int64)]
        advances = np.arange(len(INITIALS)) != INSERT
        while len(chunks):
            slot, state = slots[chunks], states[chunks]
            symbol = self.symbols[slot]
            edit = (
                _COSTS[symbol, state]
                + costs[slot[:, None] + advances, _TARGETS[symbol, state]]
            ).argmin(axis=1)
            slots[chunks], states[chunks] = (
                slot + advances[edit],
                _TARGETS[symbol, state, edit],
            )
            step = np.stack(
                [
                    chunks,
                    edit,
                    _COSTS[symbol, state, edit],
                    slot - self.firsts[chunks],
                    states[chunks],
                ]
            )
            steps.append(step[:, (symbol != END) | (edit == INSERT)])
            chunks = chunks[slots[chunks] < self.ends[chunks]]
        steps = np.hstack(steps)
        chunk_ids, edits, edit_costs, rows, next_states = steps[
            :, np.argsort(steps[0], kind="stable")
        ].astype(np.int32)
        initials = pa.array(list(INITIALS)).take(edits)
        return (
            group_records_by_text(
                chunk_ids,
                len(slots),
                initial=initials,
                cost=edit_costs,
                row=rows,
                state=next_states,
            ),
            states,
        )
