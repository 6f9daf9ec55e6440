"""Document quality scoring with attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. A small network encodes each passage,
gated attention pools the encodings, and their weighted mean is classified (Ilse, Tomczak and
Welling, "Attention-based deep multiple instance learning", 2018). All three components are trained
jointly, so the attention learns which passages determine the label.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlake.llm.learning import sigmoid
from eventlake.llm.rows import with_text_columns
from eventlake.llm.sampling import sample_training_texts

MAX_EXAMPLES = 4000
PASSAGE_BYTES = 512

# Each byte maps to the first class that contains it. All remaining bytes share one extra class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".",
    b",",
)
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        7,
    )
    for byte in range(256)
)

_NUM_FEATURES = 256 + 64 + 256 + 3
_PASSAGES_PER_BATCH = 1024
_BAGS_PER_BATCH = 64


class QualityModel(NamedTuple):
    """The network's parameters. Each layer's last row is its bias."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's score and its per-passage attention weights."""
        state = _ForwardPass(self, [passage_features(text) for text in texts])
        return state.scores.astype(np.float64), np.split(
            state.weights, state.starts[1:]
        )


def fit_quality_model(
    examples: DataFrame,
    *,
    text: str = "text",
    label: str = "label",
    width: int = 32,
    steps: int = 1000,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Fit on a sample capped at ``max_examples`` distinct texts and ``max_example_bytes``.

    Label 1 is good quality and 0 is poor; other rows are ignored. Both classes get the same sampling
    quota, and scores are calibrated to the sample's class balance. With no training examples, every
    text scores 0.5.
    """
    labelled_df = examples.filter(col(label).cast("int").isin(0, 1))
    texts, labels = sample_training_texts(
        labelled_df, text, label, max_examples, max_example_bytes
    )
    bags = [passage_features(document) for document in texts]
    return train(bags, np.array(labels, np.float32), width, steps)


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the per-passage ``attention`` weights to each row.

    Texts are split into evenly sized passages of at most ``PASSAGE_BYTES``; a null or empty text is
    one empty passage. Duplicate rows are preserved, and existing output columns are overwritten.
    """
    return with_text_columns(
        documents, text, model.predict, "score double, attention array<float>"
    )


def passage_features(text: bytes) -> np.ndarray:
    """Return per-passage byte, class-bigram and hashed-trigram histograms, diversity and length."""
    if not text:
        return np.zeros((1, _NUM_FEATURES), np.float32)
    num_passages = -(-len(text) // PASSAGE_BYTES)
    bounds = np.arange(num_passages + 1) * len(text) // num_passages
    batch_starts = range(0, num_passages, _PASSAGES_PER_BATCH)
    batch_bounds = (
        bounds[start : start + _PASSAGES_PER_BATCH + 1] for start in batch_starts
    )
    return np.vstack(
        [_extract_features(text[b[0] : b[-1]], np.diff(b)) for b in batch_bounds]
    )


def train(
    bags: Sequence[np.ndarray], labels: np.ndarray, width: int, steps: int
) -> QualityModel:
    """Minimise bag-level cross-entropy with Adam, decoupled weight decay and a fixed seed."""
    rng = np.random.default_rng(0)

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, width**-0.5, (fan_in + 1, fan_out)).astype(np.float32)

    attn_dim = max(1, width // 2)
    hidden = (
        init_layer(_NUM_FEATURES, width),
        init_layer(width, attn_dim),
        init_layer(width, attn_dim),
        init_layer(attn_dim, 1),
    )
    model = QualityModel(*hidden, np.zeros((width + 1, 1), np.float32))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1 if bags else 0):
        indices = rng.integers(len(bags), size=_BAGS_PER_BATCH)
        grads = compute_gradients(
            model, [bags[index] for index in indices], labels[indices]
        )
        learning_rate = 0.01 * (1 - step / (steps + 1))
        for param, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            param -= learning_rate * (update + 0.05 * param)
    return model


def compute_gradients(
    model: QualityModel, bags: Sequence[np.ndarray], labels: np.ndarray
) -> QualityModel:
    """Return the gradient of the mean bag-level cross-entropy with respect to each parameter."""
    state = _ForwardPass(model, bags)
    grad_logit = ((state.scores - labels) / len(bags))[:, None]
    grad_pooled = (grad_logit @ model.classifier[:-1].T)[state.owners]
    weights = state.weights[:, None]
    deviation = state.encoded - state.pooled[state.owners]
    grad_attn_logits = weights * (grad_pooled * deviation).sum(axis=1, keepdims=True)
    grad_gated = grad_attn_logits @ model.attention[:-1].T
    grad_content = grad_gated * state.gate * (1 - state.content**2)
    grad_gate = grad_gated * state.content * state.gate * (1 - state.gate)
    grad_encoded = weights * grad_pooled
    grad_encoded += grad_content @ model.content[:-1].T + grad_gate @ model.gate[:-1].T

    def layer_gradient(inputs: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
        return np.vstack([inputs.T @ grad_output, grad_output.sum(axis=0)])

    return QualityModel(
        layer_gradient(state.features, grad_encoded * (1 - state.encoded**2)),
        layer_gradient(state.encoded, grad_content),
        layer_gradient(state.encoded, grad_gate),
        layer_gradient(state.content * state.gate, grad_attn_logits),
        layer_gradient(state.pooled, grad_logit),
    )


class _ForwardPass:
    """The activations for a batch of bags, with all passages stacked in one matrix."""

    def __init__(self, model: QualityModel, bags: Sequence[np.ndarray]) -> None:
        sizes = [len(bag) for bag in bags]
        self.starts = np.cumsum([0, *sizes[:-1]])
        self.owners = np.repeat(np.arange(len(bags)), sizes)
        self.features = np.vstack(bags)
        self.encoded = np.tanh(_affine(self.features, model.encoder))
        self.content = np.tanh(_affine(self.encoded, model.content))
        self.gate = sigmoid(_affine(self.encoded, model.gate))
        attn_logits = _affine(self.content * self.gate, model.attention)[:, 0]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, self.starts)[self.owners]
        )
        self.weights = (
            exp_logits / np.add.reduceat(exp_logits, self.starts)[self.owners]
        )
        self.pooled = np.add.reduceat(self.weights[:, None] * self.encoded, self.starts)
        self.scores = sigmoid(_affine(self.pooled, model.classifier)[:, 0])


def _affine(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _extract_features(text: bytes, sizes: np.ndarray) -> np.ndarray:
    """Extract features for consecutive passages of the given sizes."""
    padded = text + b"  "
    values = np.frombuffer(padded, np.uint8).astype(np.uint32)
    classes = np.frombuffer(padded.translate(_CLASS_OF_BYTE), np.uint8)
    trigrams = values[:-2] << 16 | values[1:-1] << 8 | values[2:]
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)

    def frequencies(codes: np.ndarray) -> np.ndarray:
        counts = np.bincount(bin_offsets + codes, minlength=len(sizes) * 256)
        return counts.reshape(-1, 256) / sizes[:, None]

    trigram_freqs = frequencies(trigrams * np.uint32(0x9E3779B1) >> 24)
    class_pair_freqs = frequencies(classes[:-2] * 8 + classes[1:-1])[:, :64]
    # Repetitive text has fewer distinct trigrams than random text of the same length.
    diversity = np.count_nonzero(trigram_freqs, axis=1) / (
        -256 * np.expm1(-sizes / 256)
    )
    summary = [
        diversity,
        np.sqrt(trigram_freqs.max(axis=1)),
        np.log(sizes / PASSAGE_BYTES) / 2,
    ]
    histograms = np.sqrt(
        np.hstack([frequencies(values[:-2]), class_pair_freqs, trigram_freqs / 4])
    )
    return np.column_stack([histograms, *summary]).astype(np.float32)
