"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each bag of instances has one label. Each instance x is encoded as h = tanh(x E + e). Its attention weight is the
per-bag softmax of (tanh(h V) * sigmoid(h U)) w. A logistic output layer scores the attention-weighted sum of encodings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from terroir.llm.words import sizes_to_offsets, group_indices

_ENCODING_WIDTH, _ATTENTION_WIDTH = 32, 16
_BATCH_SIZE = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 3e-4
# Prevents standardisation from amplifying features with near-zero variance in the sample.
_MIN_SCALE = 0.1


class _ForwardPass(NamedTuple):
    """Forward pass results. Fields up to and including `attention` are per instance; the rest are per bag."""

    bag: np.ndarray
    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated-attention bag classifier. Bags are passed as concatenated instance features and non-zero `bag_sizes`."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        steps: int = 800,
        seed: int = 0,
    ) -> "GatedAttention":
        """Jointly train the encoder, attention and output layers on bag labels using mini-batch Adam."""
        rng = np.random.default_rng(seed)
        model = cls(
            features.mean(axis=0),
            features.std(axis=0) + _MIN_SCALE,
            _init_weights(features.shape[1], rng),
        )
        first_moment = dict.fromkeys(model.weights, 0.0)
        second_moment = dict.fromkeys(model.weights, 0.0)
        offsets = sizes_to_offsets(bag_sizes)
        for step in range(1, steps + 1):
            batch = rng.integers(len(bag_sizes), size=_BATCH_SIZE)
            bag_idx, instance_idx = group_indices(bag_sizes[batch])
            gradients = model.gradients(
                features[offsets[batch][bag_idx] + instance_idx],
                bag_sizes[batch],
                labels[batch],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, weight in model.weights.items():
                gradient = gradients[name] + _WEIGHT_DECAY * weight
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                weight -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def predict(
        self, features: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight."""
        result = self._forward(features, bag_sizes)
        return result.scores, result.attention

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level cross-entropy loss with respect to each weight."""
        forward = self._forward(features, bag_sizes)
        weights = self.weights
        d_logit = (forward.scores - labels) / len(bag_sizes)
        d_pooled = np.outer(d_logit, weights["output"])[forward.bag]
        d_attention_logits = forward.attention * (
            (forward.encoded - forward.pooled[forward.bag]) * d_pooled
        ).sum(axis=1)
        d_gated = np.outer(d_attention_logits, weights["relevance"])
        d_content = d_gated * forward.gate * (1 - forward.content**2)
        d_gate = d_gated * forward.content * forward.gate * (1 - forward.gate)
        d_encoded = (
            forward.attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoder = d_encoded * (1 - forward.encoded**2)
        return {
            "encoder": forward.inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": forward.encoded.T @ d_content,
            "gate": forward.encoded.T @ d_gate,
            "relevance": (forward.content * forward.gate).T @ d_attention_logits,
            "output": forward.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        weights = self.weights
        offsets = sizes_to_offsets(bag_sizes)[:-1]
        bag_idx = group_indices(bag_sizes)[0]
        inputs = (features - self.centre) / self.scale
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["relevance"]
        exp_logits = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, offsets)[bag_idx]
        )
        attention = exp_logits / np.add.reduceat(exp_logits, offsets)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(
            bag_idx, inputs, encoded, content, gate, attention, pooled, scores
        )


def _init_weights(n_features: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {
        "encoder": (n_features, _ENCODING_WIDTH),
        "content": (_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "gate": (_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "relevance": (_ATTENTION_WIDTH,),
        "output": (_ENCODING_WIDTH,),
    }
    weights = {
        name: rng.normal(scale=shape[0] ** -0.5, size=shape)
        for name, shape in shapes.items()
    }
    return {
        **weights,
        "encoder_bias": np.zeros(_ENCODING_WIDTH),
        "output_bias": np.zeros(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
