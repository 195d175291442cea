"""A hidden Markov model over runs of symbols, worked on many runs at once.

Texts are cut into lanes of LANE symbols. The product of a lane's steps, one
matrix of states by states, carries a distribution across the whole lane, so the
forward and backward recursions of long texts take few steps, and both stay
exact: every lane starts from the distribution that the text before it leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE = 64
LANES_AT_ONCE = 2048


@dataclass
class Model:
    """start: the states before a text; moves: from state to state; emits: each symbol's probability in each state, by symbol."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _sums(rows: np.ndarray) -> np.ndarray:
    """Each row's sum, as a column; a product is much faster than sum on short rows."""
    return (rows @ np.ones(rows.shape[1], rows.dtype))[:, None]


def _shares(rows: np.ndarray) -> np.ndarray:
    return rows / _sums(rows)


class Texts:
    """Symbols of several texts in one array; bounds holds where each text starts and ends. No text is empty."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        self.symbols, self.bounds = symbols, bounds
        sizes = np.diff(bounds)
        self.lanes = -(-sizes // LANE)
        self.first = np.cumsum(self.lanes) - self.lanes
        text = np.repeat(np.arange(len(sizes)), self.lanes)
        self.starts = bounds[text] + (np.arange(len(text)) - self.first[text]) * LANE
        self.sizes = np.minimum(LANE, bounds[text + 1] - self.starts)
        # Texts with the most lanes first: those that still have an nth lane are then the first few.
        self.longest = np.argsort(-self.lanes, kind="stable")
        self.with_more = np.searchsorted(-self.lanes[self.longest], -np.arange(self.lanes.max(initial=0)), "left")

    def blocks(self):
        """Lanes in blocks, longest first, each with its symbols step by step."""
        for first in range(0, len(self.starts), LANES_AT_ONCE):
            sizes = self.sizes[first : first + LANES_AT_ONCE]
            lanes = first + np.argsort(-sizes, kind="stable")
            active = np.searchsorted(-self.sizes[lanes], -np.arange(sizes.max()), "left")
            yield lanes, [self.symbols[self.starts[lanes[:n]] + step] for step, n in enumerate(active)]

    def products(self, model: Model) -> tuple[np.ndarray, np.ndarray]:
        """Each lane's product of moves and emissions, scaled, and the logarithm of that scale."""
        states = len(model.start)
        out, scale = np.empty((len(self.starts), states, states), model.emits.dtype), np.zeros(len(self.starts))
        for lanes, steps in self.blocks():
            # By first state, lane and last state: each step then works on long runs of numbers.
            product = np.repeat(np.eye(states, dtype=out.dtype)[:, None], len(lanes), axis=1)
            logs = np.zeros(len(lanes))
            for step, symbols in enumerate(steps):
                n = len(symbols)
                moved = np.matmul(product[:, :n], model.moves)
                moved *= model.emits.take(symbols, axis=0)
                if step % 16 == 15:
                    size = moved.max(axis=(0, 2))
                    moved /= size[:, None]
                    logs[:n] += np.log(size)
                if n == len(lanes):
                    product = moved
                else:
                    product[:, :n] = moved
            out[lanes], scale[lanes] = product.transpose(1, 0, 2), logs
        return out, scale

    def forward(self, model: Model, products: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log-likelihood, and the distribution of states before each lane."""
        value = np.tile(model.start, (len(self.lanes), 1))
        total, before = np.zeros(len(self.lanes)), np.empty((len(self.starts), len(model.start)), model.start.dtype)
        for nth, n in enumerate(self.with_more):
            texts = self.longest[:n]
            lane = self.first[texts] + nth
            before[lane] = value[texts]
            moved = np.einsum("ni,nij->nj", value[texts], products[lane])
            size = moved.sum(axis=1)
            value[texts] = moved / size[:, None]
            total[texts] += np.log(size) + scale[lane]
        return total, before

    def backward(self, products: np.ndarray) -> np.ndarray:
        """For each lane and state, the scaled likelihood of the text after the lane."""
        value = np.ones((len(self.lanes), products.shape[1]), products.dtype)
        after = np.empty((len(self.starts), products.shape[1]), products.dtype)
        for nth in range(len(self.with_more) - 1, -1, -1):
            texts = self.longest[: self.with_more[nth]]
            lane = self.first[texts] + nth
            after[lane] = value[texts]
            moved = np.einsum("nij,nj->ni", products[lane], value[texts])
            value[texts] = moved / moved.sum(axis=1, keepdims=True)
        return after

    def log_likelihoods(self, model: Model) -> np.ndarray:
        """The natural logarithm of each text's probability."""
        return self.forward(model, *self.products(model))[0]

    def expected_counts(self, model: Model) -> Model:
        """How often, given the texts, the model is expected to start in, move between and emit from its states."""
        start, moves, emits = np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros(model.emits.T.shape)
        # Counts are shares, so each symbol's emissions may be scaled, and single precision is enough.
        model = Model(*(part.astype(np.float32) for part in (model.start, model.moves, model.emits / model.emits.max(axis=1, keepdims=True))))
        products, scale = self.products(model)
        before, after = self.forward(model, products, scale)[1], self.backward(products)
        begins = np.zeros(len(self.starts), bool)
        begins[self.first] = True
        for lanes, steps in self.blocks():
            seen, states = [], before[lanes]
            for symbols in steps:
                moved = (states[: len(symbols)] @ model.moves) * model.emits.take(symbols, axis=0)
                states = _shares(moved)
                seen.append(states)
            later, shares = after[lanes], []
            for step in range(len(steps) - 1, -1, -1):
                n = len(steps[step])
                shares.append(_shares(seen[step] * later[:n]))
                earlier = before[lanes[:n]] if step == 0 else seen[step - 1][:n]
                ahead = model.emits.take(steps[step], axis=0) * later[:n]
                back = ahead @ model.moves.T
                moves += (earlier / _sums(earlier * back)).T @ ahead
                later[:n] = _shares(back)
            first = begins[lanes]
            start += _shares(before[lanes][first] * later[first]).sum(axis=0)
            symbols, shares = np.concatenate(steps[::-1]), np.concatenate(shares).T.copy()
            for state, share in enumerate(shares):
                emits[state] += np.bincount(symbols, share, emits.shape[1])
        return Model(start, moves * model.moves, emits.T)
