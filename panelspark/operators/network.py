"""A small feed-forward regression network whose gradients are summed over partitions.

One hidden layer of tanh units feeds a linear output.  Each pass over the rows lets every
task add up its own gradient with NumPy and return that one vector, so the driver sees
as many short vectors as there are partitions and no rows.  L-BFGS turns the gradients
into steps.  Training stops when rows held out from it are no longer forecast better.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = 8
PENALTY = 1e-3
MOST_PASSES = 60
PATIENCE = 6  # passes without a better forecast of the held-out rows
MEMORY = 8  # earlier steps that shape the next one
SEED = 17


@dataclass
class Network:
    hidden: np.ndarray  # one row for each input, then the units' offsets
    output: np.ndarray  # one weight for each unit, then the offset

    @classmethod
    def unpack(cls, weights: np.ndarray, inputs: int) -> Network:
        units = (len(weights) - 1) // (inputs + 2)
        cut = (inputs + 1) * units
        return cls(weights[:cut].reshape(inputs + 1, units), weights[cut:])

    def forecast(self, columns: Sequence[str]) -> Column:
        """The network as an expression of its input columns."""
        out = F.lit(float(self.output[-1]))
        for weights, share in zip(self.hidden.T, self.output, strict=False):
            inside = sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights, columns, strict=False)), F.lit(float(weights[-1])))
            out = out + F.lit(float(share)) * F.tanh(inside)
        return out


def gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Half the squared error of some rows, and its gradient by all weights."""
    net = Network.unpack(weights, x.shape[1])
    active = np.tanh(x @ net.hidden[:-1] + net.hidden[-1])
    error = active @ net.output[:-1] + net.output[-1] - y
    back = np.outer(error, net.output[:-1]) * (1 - active**2)
    parts = [x.T @ back, back.sum(0), active.T @ error, [error.sum()]]
    return float(error @ error) / 2, np.concatenate([np.ravel(p) for p in parts])


def _pass_over(rows: DataFrame, inputs: Sequence[str], target: str, held_out: str) -> Callable:
    """A function of the weights: mean loss and gradient over training rows, and mean loss over held-out rows."""
    data = rows.select(*inputs, target, held_out)

    def run(weights: np.ndarray) -> tuple[float, np.ndarray, float]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(weights) + 4)
            for batch in batches:
                *x, y, out = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                x, out = np.column_stack(x), out.astype(bool)
                loss, slope = gradient(weights, x[~out], y[~out])
                sums += np.concatenate([[len(y) - out.sum(), loss, out.sum(), gradient(weights, x[out], y[out])[0]], slope])
            yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], ["sums"])

        n, loss, n_out, loss_out, *slope = np.sum([r[0] for r in data.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
        return loss / max(n, 1), np.array(slope) / max(n, 1), loss_out / max(n_out, 1)

    return run


def _direction(slope: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The L-BFGS direction from the latest moves and the changes of the gradient they made."""
    d, shares = -slope, []
    for move, change in reversed(steps):
        shares.append(move @ d / (move @ change))
        d = d - shares[-1] * change
    if steps:
        move, change = steps[-1]
        d = d * (move @ change) / (change @ change)
    for move, change in steps:
        d = d + (shares.pop() - change @ d / (move @ change)) * move
    return d


def fit_network(rows: DataFrame, inputs: Sequence[str], target: str, held_out: str, units: int = UNITS, penalty: float = PENALTY) -> Network:
    """Learn ``target`` from standardised ``inputs``, all of them known, on the rows where ``held_out`` is false.

    Returns the weights that forecast the held-out rows best, or the last ones if there are none.
    ``rows`` is read once a pass, so it should be a stored table.
    """
    draw = np.random.default_rng(SEED)
    k = len(inputs)
    weights = np.concatenate([draw.normal(scale=k**-0.5, size=k * units), np.zeros(units), draw.normal(scale=0.1, size=units), [0.0]])
    run = _pass_over(rows, inputs, target, held_out)

    def objective(w: np.ndarray) -> tuple[float, np.ndarray, float]:
        loss, slope, outside = run(w)
        return loss + penalty / 2 * w @ w, slope + penalty * w, outside

    loss, slope, outside = objective(weights)
    best, best_outside, since, size = weights, outside, 0, 1.0
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MOST_PASSES):
        d = _direction(slope, steps)
        new = weights + size * d
        new_loss, new_slope, outside = objective(new)
        if new_loss > loss + 1e-4 * size * (slope @ d):  # too far: try again nearer by
            size /= 4
            if size < 1e-6:
                break
            continue
        move, change = new - weights, new_slope - slope
        if move @ change > 1e-12:
            steps = [*steps[1 - MEMORY :], (move, change)]
        weights, loss, slope, size = new, new_loss, new_slope, 1.0
        since = 0 if outside < best_outside or not outside else since + 1
        if not since:
            best, best_outside = weights, outside
        if since >= PATIENCE or np.abs(slope).max() < 1e-7:
            break
    return Network.unpack(best, k)
