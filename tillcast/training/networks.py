"""Distributed full-batch training of each segment's network, including its gates.

In each pass, tasks sum the loss, gradient and curvature factors at the current weights, Spark
aggregates the partial sums, and the optimizer takes one step. The sums are independent of
partitioning, so the fit is too. One Spark job per pass covers all segments. Few passes are needed
because updates use natural gradients with factored curvature (K-FAC; Martens and Grosse, 2015).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.networks import NUM_GATES, Layer, Network, Scalers
from tillcast.operators.batches import revenue_and_flags, iter_example_batches
from tillcast.rules import INPUT_WIDTH, LAGS

# Fraction of a curvature factor's mean diagonal added to its diagonal before inversion.
DAMPING = 0.3

# Initial step size, and its multipliers after an accepted and a rejected step.
FIRST_STRIDE, GROWTH, BACKOFF = 0.5, 1.2, 1 / 3

# Ratio of a layer's output to its candidate gate activation near zero.
LAYER_GAIN = 0.25


@dataclass(frozen=True)
class NetworkSettings:
    """Network size and training hyperparameters.

    Errors above `huber_width` (in scaled units) are penalised linearly to limit outlier influence.
    `shard_examples` is the batch size within a task; it bounds memory without affecting the fit.
    """

    units: tuple[int, ...] = (4,)
    passes: int = 8
    shard_examples: int = 1_024
    huber_width: float = 0.1
    seed: int = 7


def train_networks(
    segment_series: DataFrame,
    scalers: Mapping[str, Scalers],
    settings: NetworkSettings = NetworkSettings(),
) -> dict[str, Network]:
    """Fit a network for each segment that has scalers.

    The series are not shuffled. Up to floating-point summation order, the same history gives the
    same network regardless of partitioning, other segments, or how often the history is repeated.
    """
    if not scalers:
        return {}
    eligible_df = segment_series.where(
        F.col("segment").isin(*scalers) & (F.size("days") > LAGS)
    )
    revenue, flags = revenue_and_flags("days")
    series = eligible_df.select(
        "segment", revenue.alias("revenue"), flags.alias("flags")
    )
    optimizers = {segment: DescentOptimizer(settings) for segment in scalers}
    series.persist()
    try:
        for _ in range(settings.passes):
            trials = {segment: opt.trial for segment, opt in optimizers.items()}
            for segment, sums in _aggregate_loss_sums(
                series, scalers, trials, settings
            ).items():
                optimizers[segment].advance(sums)
    finally:
        series.unpersist()
    return {
        name: weights_to_network(opt.weights, settings.units)
        for name, opt in optimizers.items()
    }


class DescentOptimizer:
    """Natural gradient descent with backtracking for a single network.

    Tracks the best `weights` so far and the `trial` weights to evaluate next. A trial that lowers
    the mean loss is accepted and the step size grows. Otherwise the same direction is retried with
    a smaller step, so the loss never increases.
    """

    def __init__(self, settings: NetworkSettings):
        self.units = settings.units
        self.weights = self.trial = initialise_weights(settings)
        self.loss = np.inf
        self.stride = FIRST_STRIDE
        self.direction = 0.0

    def advance(self, sums: np.ndarray) -> None:
        """Accept or reject the trial given its `compute_loss_sums` result, and propose the next."""
        loss, gradient, *factors = _unflatten(
            sums[1:] / sums[0], _loss_sum_shapes(self.units)
        )
        self.stride *= GROWTH if loss < self.loss else BACKOFF
        if loss < self.loss:
            self.weights, self.loss = self.trial, loss
            self.direction = _natural_gradient(
                weights_to_network(gradient, self.units), factors
            )
        self.trial = self.weights - self.stride * self.direction


def initialise_weights(settings: NetworkSettings) -> np.ndarray:
    """Return a flat vector of random weights for a nearly linear network that outputs 0.

    The first layer's candidate gates are zeroed and its other weights are small. Later layers and
    the output weights are scaled to compensate for `LAYER_GAIN`.
    """
    n_params = sum(map(prod, _parameter_shapes(settings.units)))
    weights = np.random.default_rng(settings.seed).normal(size=n_params)
    (first_layer, *later_layers), out_w, _ = weights_to_network(weights, settings.units)
    for param in first_layer:
        param *= 0.01
        np.split(param, NUM_GATES)[1][:] = 0
    for layer in later_layers:
        layer.w[:] /= LAYER_GAIN * np.sqrt(layer.w.shape[1])
        layer.b[:] = 0
    out_w[:], weights[-1] = 2 / LAYER_GAIN, 0
    return weights


def weights_to_network(weights: np.ndarray, units: tuple[int, ...]) -> Network:
    """Build a network whose parameters are consecutive slices of a flat weight vector."""
    *gates, out_w, out_b = _unflatten(weights, _parameter_shapes(units))
    return Network(
        [Layer(w, b) for w, b in zip(gates[::2], gates[1::2])], out_w, out_b[0]
    )


def compute_loss_sums(
    network: Network, inputs: np.ndarray, labels: np.ndarray, huber_width: float
) -> np.ndarray:
    """Return the example count and summed Huber loss, gradient and curvature as a flat vector.

    The gradient has the same layout as the weights. Each layer, followed by the output layer, has
    two curvature factors: the Gram matrices of its inputs and of the output's gradients with
    respect to its pre-activations. Both downweight an example the further its error exceeds
    `huber_width`.
    """
    activations = []
    for layer in network.layers:
        input_gate, candidate, output_gate = layer.gates(inputs)
        cell = np.tanh(input_gate * candidate)
        activations.append((layer, inputs, input_gate, candidate, output_gate, cell))
        inputs = output_gate * cell

    layer_terms = [(inputs, np.ones((len(labels), 1)))]
    grad_hidden = network.out_w
    errors = inputs @ network.out_w + network.out_b - labels
    for layer, inputs, input_gate, candidate, output_gate, cell in reversed(
        activations
    ):
        grad_cell = grad_hidden * output_gate * (1 - cell * cell)
        grad_gates = np.hstack(
            [
                grad_cell * candidate * input_gate * (1 - input_gate),
                grad_cell * input_gate * (1 - candidate * candidate),
                grad_hidden * cell * output_gate * (1 - output_gate),
            ]
        )
        layer_terms.insert(0, (inputs, grad_gates))
        if layer is not network.layers[0]:
            grad_hidden = grad_gates @ layer.w

    loss_grad = errors.clip(-huber_width, huber_width)
    sqrt_weights = np.sqrt(huber_width / np.abs(errors).clip(huber_width))[:, None]
    gradient, factors = [], []
    for inputs, grad_gates in layer_terms:
        gradient += [(grad_gates.T * loss_grad) @ inputs, loss_grad @ grad_gates]
        for weighted in (
            np.hstack([sqrt_weights * inputs, sqrt_weights]),
            sqrt_weights * grad_gates,
        ):
            factors.append(weighted.T @ weighted)
    totals = [len(labels), loss_grad @ (errors - loss_grad / 2)]
    return np.concatenate([totals, *gradient, *factors], axis=None)


def _natural_gradient(gradient: Network, factors: list[np.ndarray]) -> np.ndarray:
    """Precondition each layer's gradient by its two curvature factors, in the weights' layout."""

    def solve_damped(factor: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        ridge = DAMPING * factor.diagonal().mean() + 1e-12
        return np.linalg.solve(factor + ridge * np.eye(len(factor)), rhs)

    parts = []
    layer_grads = [*gradient.layers, (gradient.out_w[None], [gradient.out_b])]
    for (w, b), input_cov, gate_cov in zip(layer_grads, factors[::2], factors[1::2]):
        # Rescale: both factors include the mean example weight, but the curvature includes it once.
        step = input_cov[-1, -1] * solve_damped(
            gate_cov, solve_damped(input_cov, np.vstack([w.T, b])).T
        )
        parts += [step[:, :-1], step[:, -1]]
    return np.concatenate(parts, axis=None)


def _aggregate_loss_sums(
    series: DataFrame,
    scalers: Mapping[str, Scalers],
    weights: Mapping[str, np.ndarray],
    settings: NetworkSettings,
) -> dict[str, np.ndarray]:
    """Aggregate `compute_loss_sums` by segment.

    Each task emits one vector per segment, regardless of partition size.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        networks = {
            name: weights_to_network(w, settings.units) for name, w in weights.items()
        }
        totals = {}
        for batch in batches:
            for segment, _, x, actual in iter_example_batches(
                *batch.columns, settings.shard_examples
            ):
                scaled = scalers[segment].scale_inputs(x), scalers[
                    segment
                ].scale_revenue(actual)
                sums = compute_loss_sums(
                    networks[segment], *scaled, settings.huber_width
                )
                totals[segment] = totals.get(segment, 0) + sums
        for segment, sums in totals.items():
            yield pa.record_batch({"segment": [segment], "sums": [sums]})

    partial_sums_df = series.mapInArrow(
        sum_partition, "segment string, sums array<double>"
    )
    exploded_df = partial_sums_df.select(
        "segment", F.posexplode("sums").alias("place", "value")
    )
    totals_df = exploded_df.groupBy("segment", "place").agg(
        F.sum("value").alias("value")
    )
    sorted_pdf = totals_df.toArrow().sort_by("place").to_pandas()
    return {
        segment: group.value.to_numpy()
        for segment, group in sorted_pdf.groupby("segment")
    }


def _parameter_shapes(units: tuple[int, ...]) -> list[tuple[int, ...]]:
    shapes = []
    for width, n_units in zip((INPUT_WIDTH, *units), units):
        shapes += [(NUM_GATES * n_units, width), (NUM_GATES * n_units,)]
    return [*shapes, (units[-1],), (1,)]


def _loss_sum_shapes(units: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Return the shapes of the loss, the gradient and the curvature factors."""
    layer_dims = zip(
        (INPUT_WIDTH, *units), (*[NUM_GATES * n_units for n_units in units], 1)
    )
    factor_shapes = [
        (dim, dim) for width, n_gates in layer_dims for dim in (width + 1, n_gates)
    ]
    return [(), (sum(map(prod, _parameter_shapes(units))),), *factor_shapes]


def _unflatten(vector: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    parts = np.split(vector, np.cumsum([prod(shape) for shape in shapes]))
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]
