"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag's instances are the rows between two consecutive ``bag_offsets``. Labels are per bag, not per instance.
"""

from dataclasses import dataclass

import numpy as np

from lapwright.llm import arrays

_BAGS_PER_BATCH = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class GatedAttention:
    """Bag classifier that encodes each instance, pools the encodings with learned attention and scores the result."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bag_offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
        width: int = 24,
    ) -> "GatedAttention":
        """Train with Adam to minimize cross-entropy. With no training bags, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        shapes = {
            "encode": (features.shape[1], width),
            "value": (width, width),
            "gate": (width, width),
        }
        weights = {
            name: rng.normal(0, width**-0.5, (fan_in + 1, fan_out))
            for name, (fan_in, fan_out) in shapes.items()
        }
        weights |= {name: np.zeros((width + 1, 1)) for name in ("attend", "classify")}
        model = cls(features.sum(axis=0, dtype=float) / max(len(features), 1), weights)

        moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }
        for step in range(1, steps + 1 if len(labels) else 0):
            bag_ids = rng.integers(len(labels), size=_BAGS_PER_BATCH)
            sizes = bag_offsets[bag_ids + 1] - bag_offsets[bag_ids]
            batch = (
                features[arrays.concat_ranges(bag_offsets[bag_ids], sizes)],
                arrays.sizes_to_offsets(sizes),
                labels[bag_ids],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(*batch).items():
                gradient += _WEIGHT_DECAY * weights[name]
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        return model

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Encode each instance independently of its bag."""
        return np.tanh(self._layer("encode", features - self.centre))

    def attend(self, encoded: np.ndarray, bag_offsets: np.ndarray) -> np.ndarray:
        """Return the instances' attention weights as a column vector. Weights sum to 1 within each bag."""
        bag_ids = arrays.offsets_to_group_ids(bag_offsets)
        logits = self._layer("attend", np.multiply(*self._gates(encoded)))
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, bag_offsets[:-1])[bag_ids]
        )
        return exp_logits / np.add.reduceat(exp_logits, bag_offsets[:-1])[bag_ids]

    def score(self, encoded: np.ndarray, bag_offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each bag."""
        pooled = np.add.reduceat(
            self.attend(encoded, bag_offsets) * encoded, bag_offsets[:-1]
        )
        return _sigmoid(self._layer("classify", pooled)).ravel()

    def gradients(
        self, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy over bags with respect to each layer's weights."""
        grads = {}

        def backward(
            name: str, inputs: np.ndarray, grad_output: np.ndarray
        ) -> np.ndarray:
            grads[name] = np.vstack([inputs.T @ grad_output, grad_output.sum(axis=0)])
            return grad_output @ self.weights[name][:-1].T

        bag_ids = arrays.offsets_to_group_ids(bag_offsets)
        encoded = self.encode(features)
        attention, (value, gate) = self.attend(encoded, bag_offsets), self._gates(
            encoded
        )
        pooled = np.add.reduceat(attention * encoded, bag_offsets[:-1])
        errors = _sigmoid(self._layer("classify", pooled)) - labels[:, None]

        grad_pooled = backward("classify", pooled, errors / len(labels))[bag_ids]
        grad_logits = attention * (grad_pooled * (encoded - pooled[bag_ids])).sum(
            axis=1, keepdims=True
        )
        grad_gated = backward("attend", value * gate, grad_logits)
        grad_encoded = grad_pooled * attention
        grad_encoded += backward("value", encoded, grad_gated * gate * (1 - value**2))
        grad_encoded += backward(
            "gate", encoded, grad_gated * value * gate * (1 - gate)
        )
        backward("encode", features - self.centre, grad_encoded * (1 - encoded**2))
        return grads

    def _gates(self, encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.tanh(self._layer("value", encoded)), _sigmoid(
            self._layer("gate", encoded)
        )

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name][:-1] + self.weights[name][-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
