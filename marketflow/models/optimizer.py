"""One pass of Adam (Kingma and Ba, 2015) over the examples that a task holds.

The optimiser's whole *state* is one vector: the weights, both moment estimates and the step count.
It can therefore be shipped, saved and averaged across tasks like any other array.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from marketflow.models.arrays import aligned_zeros

BATCH_SIZE = 32
LEARNING_RATE = 0.001

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7
# Without it the moments of idle weights decay into subnormal numbers, on which processors are many times slower.
_TINY_GRADIENT = 1e-15

# Maps the weights and the positions of a batch's examples to the batch's mean loss and its gradient.
Objective = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]

# Arrays that describe some examples. The first has one row for each.
Batch = tuple[np.ndarray, ...]
# Maps one batch for each copy of a model to the copies' mean losses and gradients.
JointObjective = Callable[[Sequence[Batch]], tuple[Sequence[float], np.ndarray]]


def init_optimizer_state(weights: np.ndarray) -> np.ndarray:
    """The state from which training of these weights starts."""
    return np.concatenate([weights, np.zeros(2 * len(weights) + 1)])


def get_weights(state: np.ndarray) -> np.ndarray:
    """The weights within a state."""
    return state[: len(state) // 3]


class Adam:
    """The optimiser at work from a state. ``weights`` changes in place, so a network may keep views of it.

    Given a matrix of states with equal step counts, it moves each row on its own.
    """

    def __init__(
        self,
        state: np.ndarray,
        learning_rate: float = LEARNING_RATE,
        precision: type = float,
    ) -> None:
        parts = np.split(state[..., :-1], 3, axis=-1)
        arrays = [aligned_zeros(parts[0].shape, precision) for _ in range(4)]
        for array, part in zip(arrays, parts):
            array[:] = part
        self.weights, self._mean, self._square, self._work = arrays
        self._n_steps = float(state.flat[-1])
        self._learning_rate = learning_rate

    def step(self, gradient: np.ndarray) -> None:
        """Move the weights by one batch's gradient."""
        self._n_steps += 1
        work = np.add(
            gradient, _TINY_GRADIENT, out=self._work, dtype=self.weights.dtype
        )
        work *= 1 - _MEAN_DECAY
        self._mean *= _MEAN_DECAY
        self._mean += work
        work *= work
        work *= (1 - _SQUARE_DECAY) / (1 - _MEAN_DECAY) ** 2
        self._square *= _SQUARE_DECAY
        self._square += work
        np.sqrt(self._square, out=work)
        work += _EPSILON
        np.divide(self._mean, work, out=work)
        work *= (
            self._learning_rate
            * math.sqrt(1 - _SQUARE_DECAY**self._n_steps)
            / (1 - _MEAN_DECAY**self._n_steps)
        )
        self.weights -= work

    def state(self) -> np.ndarray:
        """The state that has been reached."""
        n_steps = np.full((*self.weights.shape[:-1], 1), self._n_steps)
        return np.concatenate(
            [self.weights, self._mean, self._square, n_steps], axis=-1
        )


def train_epoch(
    state: np.ndarray,
    objective: Objective,
    order: np.ndarray,
    batch_size: int = BATCH_SIZE,
    learning_rate: float = LEARNING_RATE,
) -> tuple[np.ndarray, float]:
    """Take one step per batch of the examples in ``order``. Returns the new state and the mean loss met."""

    def bind(weights: np.ndarray, _: int) -> JointObjective:
        def alone(batches: Sequence[Batch]) -> tuple[list[float], np.ndarray]:
            loss, gradient = objective(weights[0], *batches[0])
            return [loss], gradient[None]

        return alone

    feed = (
        (order[start : start + batch_size],)
        for start in range(0, len(order), batch_size)
    )
    [(_, loss, state)] = descend_together(state, bind, [feed], learning_rate)
    return state, loss


def descend_together(
    state: np.ndarray,
    bind: Callable[[np.ndarray, int], JointObjective],
    feeds: Sequence[Iterator[Batch]],
    learning_rate: float = LEARNING_RATE,
    precision: type = float,
) -> list[tuple[int, float, np.ndarray]]:
    """Train one copy of ``state`` on each feed of batches. Returns each copy's examples, mean loss and new state.

    A batch is so small that the number of NumPy calls sets the speed. Copies therefore share their calls for as long
    as their batches are of one size, yet each ends as it would alone. ``bind`` makes their objective from that size
    and from their rows of weights, which change in place.
    """
    states = np.tile(state, (len(feeds), 1))
    n_examples = [0] * len(feeds)
    total_losses = [0.0] * len(feeds)
    upcoming = [next(feed, None) for feed in feeds]

    def next_size(copy: int) -> int:
        return len(upcoming[copy][0]) if upcoming[copy] else 0

    level_groups = [list(range(len(feeds)))]
    while level_groups:
        sizes = {copy: next_size(copy) for copy in level_groups.pop()}
        for size in set(sizes.values()) - {0}:
            copies = [copy for copy in sizes if sizes[copy] == size]
            optimizer = Adam(states[copies], learning_rate, precision)
            objective = bind(optimizer.weights, size)
            while all(next_size(copy) == size for copy in copies):
                losses, gradients = objective([upcoming[copy] for copy in copies])
                optimizer.step(gradients)
                for copy, loss in zip(copies, losses):
                    n_examples[copy] += size
                    total_losses[copy] += loss * size
                    upcoming[copy] = next(feeds[copy], None)
            states[copies] = optimizer.state()
            level_groups.append(copies)
    return [
        (count, total / max(count, 1), reached)
        for count, total, reached in zip(n_examples, total_losses, states)
    ]
