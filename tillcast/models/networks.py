"""Single-timestep LSTM networks and their input and target scalers.

With one timestep and no initial state, the forget gate and recurrent weights have no effect.
Each layer reduces to sigmoid(o) * tanh(sigmoid(i) * tanh(g)) over three affine gates.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from tillcast.rules import INPUT_WIDTH

NUM_GATES = 3


def _sigmoid(values: np.ndarray) -> np.ndarray:
    # Use tanh because, unlike exp, it cannot overflow.
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Layer(NamedTuple):
    """An LSTM layer. Rows of `w` and `b` hold the input, candidate and output gates, in order."""

    w: np.ndarray
    b: np.ndarray

    def gates(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        input_gate, candidate, output_gate = np.hsplit(
            inputs @ self.w.T + self.b, NUM_GATES
        )
        return _sigmoid(input_gate), np.tanh(candidate), _sigmoid(output_gate)

    def output(self, inputs: np.ndarray) -> np.ndarray:
        input_gate, candidate, output_gate = self.gates(inputs)
        return output_gate * np.tanh(input_gate * candidate)


class Network(NamedTuple):
    """Stacked LSTM layers with a linear output, mapping scaled inputs to scaled revenue."""

    layers: list[Layer]
    out_w: np.ndarray
    out_b: float

    @classmethod
    def from_row(cls, row: Mapping) -> "Network":
        """Parse a `segment_networks` row, raising ValueError if the layer shapes do not match."""
        input_dim = INPUT_WIDTH
        is_valid = bool(row["layers"])
        for layer in row["layers"]:
            units = len(layer["b"]) // NUM_GATES
            is_valid &= len(layer["w"]) == len(layer["b"]) == NUM_GATES * units > 0
            is_valid &= all(len(weights) == input_dim for weights in layer["w"])
            input_dim = units
        if not is_valid or len(row["out_w"]) != input_dim:
            raise ValueError(
                f"the network of segment {row['segment']!r} has mismatched sizes"
            )
        layers = [
            Layer(np.array(layer["w"]), np.array(layer["b"])) for layer in row["layers"]
        ]
        return cls(layers, np.array(row["out_w"]), row["out_b"])

    def to_row(self, segment: str) -> dict:
        return {
            "segment": segment,
            "layers": [
                {"w": layer.w.tolist(), "b": layer.b.tolist()} for layer in self.layers
            ],
            "out_w": self.out_w.tolist(),
            "out_b": float(self.out_b),
        }

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden state of the last LSTM layer."""
        for layer in self.layers:
            inputs = layer.output(inputs)
        return inputs

    def output(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.out_w + self.out_b


class Scalers(NamedTuple):
    """Affine transforms between original units and the network's scaled inputs and target."""

    x_centre: np.ndarray
    x_scale: np.ndarray
    y_centre: float
    y_scale: float

    @classmethod
    def from_row(cls, row: Mapping) -> "Scalers":
        """Parse a `segment_scalers` row, raising ValueError for invalid sizes or scales."""
        if not len(row["x_centre"]) == len(row["x_scale"]) == INPUT_WIDTH:
            raise ValueError(
                f"the scalers of segment {row['segment']!r} have mismatched sizes"
            )
        if not all(
            0 < (scale or 0) < np.inf for scale in [*row["x_scale"], row["y_scale"]]
        ):
            raise ValueError(
                f"a scale of segment {row['segment']!r} is not positive and finite"
            )
        return cls(
            np.array(row["x_centre"]),
            np.array(row["x_scale"]),
            row["y_centre"],
            row["y_scale"],
        )

    def scale_inputs(self, inputs: np.ndarray) -> np.ndarray:
        return (inputs - self.x_centre) / self.x_scale

    def scale_revenue(self, revenue: np.ndarray) -> np.ndarray:
        return (revenue - self.y_centre) / self.y_scale

    def unscale_revenue(self, scaled: np.ndarray) -> np.ndarray:
        return scaled * self.y_scale + self.y_centre


class SegmentModel(NamedTuple):
    """A network and its scalers, used to predict revenue from unscaled inputs."""

    scalers: Scalers
    network: Network

    def scaled_output(self, inputs: np.ndarray) -> np.ndarray:
        return self.network.output(self.scalers.scale_inputs(inputs))

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.scalers.unscale_revenue(self.scaled_output(inputs))

    def equals(self, other: "SegmentModel") -> bool:
        """Return whether both models have identical parameters, and thus identical predictions."""
        same_scalers = all(map(np.array_equal, self.scalers, other.scalers))
        return same_scalers and self.network.to_row("") == other.network.to_row("")
