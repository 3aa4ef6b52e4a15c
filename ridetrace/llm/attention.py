"""A small causal self-attention language model over subword ids, with backpropagation, in NumPy.

A single attention head with a learned relative position bias attends over a sliding window. A
hidden layer takes the current token's embedding and the attention output, and predicts the class
of the next token. Classes are contiguous ranges of the alphabetically sorted vocabulary, balanced
by corpus frequency. Within a class, a token's probability is proportional to its corpus count.
Token probabilities therefore sum to one while only requiring a softmax over the classes.

Both softmaxes use ``approx_exp2`` instead of the exponential function. The approximation is part
of the model's definition, so probabilities and gradients are exact with respect to it.
"""

from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ridetrace.llm.training import named_views, init_weights
from ridetrace.llm.words import counts_to_offsets, concat_ranges

_EXPONENT_LIMIT = 50.0
_TOKENS_PER_BATCH = 2000
_PRIOR_COUNT = 0.1


@dataclass(frozen=True)
class Architecture:
    """Model dimensions.

    A window holds ``context`` tokens and scores the last ``stride`` of them, so consecutive
    windows overlap by ``context - stride``. The most frequent tokens each get a dedicated row of
    the ``embeddings``; all other tokens share the last eighth of the rows.
    """

    context: int = 24
    stride: int = 16
    width: int = 16
    hidden: int = 32
    classes: int = 64
    embeddings: int = 2048

    def __post_init__(self):
        if not 0 < self.stride <= self.context or self.embeddings < 8:
            raise ValueError(
                "stride must be from 1 to context, and embeddings at least 8"
            )

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each weight tensor. A dense layer's last column is its bias."""
        return {
            "embedding": (self.embeddings, self.width),
            "query": (self.width, self.width),
            "distance_bias": (self.context,),
            "hidden": (self.hidden, 2 * self.width + 1),
            "output": (self.classes, self.hidden + 1),
        }


class Windows(NamedTuple):
    """Input ids, target ids and a mask of non-padding targets (``real``), one row per window."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Windows":
        """Select windows by index array or slice."""
        if isinstance(indices, slice):
            return Windows(*(arr[indices] for arr in self))
        return Windows(*(arr.take(indices, axis=0) for arr in self))


class _Activations(NamedTuple):
    rows: np.ndarray
    seen: np.ndarray
    last: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_total: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class AttentionModel:
    """Model weights and the token lookup tables derived from the corpus counts.

    ``counts`` has one entry per subword id, plus a final entry for the end-of-text token, which
    also pads the start of a text. ``sorted_ids`` lists these ids in lexicographic byte order.
    """

    def __init__(
        self,
        architecture: Architecture,
        counts: np.ndarray,
        sorted_ids: np.ndarray,
        seed: int,
    ):
        self.architecture = architecture
        self.end_id = len(counts) - 1
        self.batch_windows = max(1, _TOKENS_PER_BATCH // architecture.stride)
        token_probs = (counts + _PRIOR_COUNT) / (counts + _PRIOR_COUNT).sum()
        self._class_of = np.empty(len(counts), np.min_scalar_type(architecture.classes))
        self._class_of[sorted_ids] = _assign_balanced_groups(
            token_probs[sorted_ids], architecture.classes
        )
        class_probs = np.bincount(self._class_of, token_probs, architecture.classes)
        self._log_share = np.log2(token_probs / class_probs[self._class_of])

        rank = np.argsort(np.argsort(-counts, kind="stable"))
        n_shared = architecture.embeddings // 8
        n_dedicated = architecture.embeddings - n_shared
        embedding_rows = np.where(
            rank < n_dedicated, rank, n_dedicated + rank % n_shared
        )
        self._row_of = embedding_rows.astype(
            np.min_scalar_type(architecture.embeddings)
        )

        positions = np.arange(architecture.context)
        self._distance = positions[-architecture.stride :] - positions[:, None]
        # Viewing float pairs as complex numbers gives the same sums with half the scatter-adds.
        self._cell_type, pack_size = (
            (np.float32, 1) if architecture.width % 2 else (np.complex64, 2)
        )
        flat_indices = np.arange(
            architecture.embeddings * architecture.width // pack_size
        )
        self._embedding_cells = flat_indices.reshape(architecture.embeddings, -1)
        self._visible = np.empty((architecture.context, 0), np.float32)
        init_stds = {"embedding": 0.5, "query": 0.02, "output": 0.05}
        init_stds["hidden"] = architecture.width**-0.5
        self.weights = init_weights(architecture.shapes, init_stds, seed).astype(
            np.float32
        )
        self._layers()["output"][:, -1] = np.log2(class_probs + 1e-12)

    def __setstate__(self, state: dict) -> None:
        # An unpickled array has its own copy of its dtype, which disables NumPy's fast paths.
        for name, value in state.items():
            is_array = isinstance(value, np.ndarray)
            setattr(
                self, name, value.view(value.dtype.type).copy() if is_array else value
            )

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[Windows, np.ndarray]:
        """Split texts into windows, and return them with each text's window offsets.

        Every token, including each text's end-of-text token, is a target exactly once.
        """
        context = self.architecture.context
        stride = self.architecture.stride
        lengths = np.diff(offsets)
        left_pad = context - stride + 1
        n_windows = lengths // stride + 1
        padded_offsets = counts_to_offsets(left_pad + n_windows * stride)
        padded_ids = np.full(padded_offsets[-1], self.end_id, np.int32)
        padded_ids[concat_ranges(padded_offsets[:-1] + left_pad, lengths)] = ids
        starts = concat_ranges(np.zeros_like(n_windows), n_windows) * stride
        spans = sliding_window_view(padded_ids, context + 1)[
            np.repeat(padded_offsets[:-1], n_windows) + starts
        ]
        mask = np.arange(stride) <= (np.repeat(lengths, n_windows) - starts)[:, None]
        return Windows(
            spans[:, :-1].copy(), spans[:, -stride:].copy(), mask
        ), counts_to_offsets(n_windows)

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the log2 probability of each target, or zero for padding."""
        exp_logits = self._forward(windows, self._layers()).odds
        targets = windows.targets.ravel()
        class_log_probs = np.log2(
            exp_logits.take(self._cells_of(targets)) / exp_logits.sum(axis=0)
        )
        return (class_log_probs + self._log_share.take(targets)).reshape(
            windows.real.shape
        ) * windows.real

    def gradient(self, windows: Windows) -> np.ndarray:
        """Return the weight gradient of the mean cross-entropy in bits, ignoring padding."""
        layers = self._layers()
        width = self.architecture.width
        stride = self.architecture.stride
        activations = self._forward(windows, layers)
        loss_weights = windows.real.ravel().astype(np.float32)
        loss_weights /= loss_weights.sum() * log(2)
        target_idx = self._cells_of(windows.targets.ravel())
        target_exp = activations.odds.take(target_idx)
        sum_exp = activations.odds.sum(axis=0)
        d_logits = approx_exp2_derivative(activations.odds, out=activations.odds)
        d_logits *= loss_weights / sum_exp
        d_logits.ravel()[target_idx] -= (
            loss_weights * approx_exp2_derivative(target_exp) / target_exp
        )
        # Compute each layer's weight gradient right away, while its operands are in the CPU cache.
        d_output_weights = (activations.hidden @ d_logits.T).T
        d_hidden = layers["output"][:, :-1].T @ d_logits
        d_hidden *= (activations.hidden[:-1] > 0).view(np.uint8)
        d_hidden_weights = (activations.inputs @ d_hidden.T).T
        d_query_inputs, d_context = (layers["hidden"][:, :-1].T @ d_hidden).reshape(
            2, width, -1
        )

        d_context /= activations.attention_total
        d_scores = self._per_window(activations.seen, d_context)
        attn_output = activations.inputs[width:-1]
        d_scores -= np.multiply(d_context, attn_output, out=attn_output).sum(axis=0)
        d_scores *= approx_exp2_derivative(activations.attention)
        d_queries = self._per_window(activations.seen.transpose(0, 2, 1), d_scores)
        d_query_inputs += layers["query"].T @ d_queries
        d_embedded = self._split(activations.attention) @ self._split(d_context).mT
        d_embedded += self._split(d_scores) @ self._split(activations.queries).mT
        d_embedded[:, -stride:] += d_query_inputs.T.copy().reshape(-1, stride, width)

        d_embedding_table = np.zeros(self._embedding_cells.size, self._cell_type)
        d_packed = d_embedded.astype(np.float32, copy=False).view(self._cell_type)
        np.add.at(
            d_embedding_table,
            self._embedding_cells.take(activations.rows, 0).ravel(),
            d_packed.ravel(),
        )
        ones = np.ones(len(d_embedded), d_scores.dtype)
        d_position_bias = ones @ d_scores.reshape(len(d_scores), -1, stride)
        grads = {
            "embedding": d_embedding_table.view(np.float32),
            "query": d_queries @ activations.last,
            "distance_bias": np.bincount(
                np.maximum(self._distance, 0).ravel(), d_position_bias.ravel()
            ),
            "hidden": d_hidden_weights,
            "output": d_output_weights,
        }
        return np.concatenate(
            [grads[name].ravel() for name in layers], dtype=np.float32
        )

    def _layers(self) -> dict[str, np.ndarray]:
        return named_views(self.weights, self.architecture.shapes)

    def _cells_of(self, targets: np.ndarray) -> np.ndarray:
        return self._class_of.take(targets) * np.intp(len(targets)) + np.arange(
            len(targets)
        )

    def _forward(self, windows: Windows, layers: dict[str, np.ndarray]) -> _Activations:
        """Run the forward pass.

        Activations have one column per scored token, so NumPy can vectorise over long rows. With
        a single head, the key and value matrices fold into the query matrix and the hidden layer.
        """
        rows = self._row_of.take(windows.inputs)
        width = self.architecture.width
        embedded = layers["embedding"].take(rows, axis=0)
        query_inputs = embedded[:, -self.architecture.stride :].reshape(-1, width)
        queries = layers["query"] @ query_inputs.T
        scores = self._per_window(embedded, queries)
        scores += _tile_columns(
            layers["distance_bias"].take(self._distance), len(embedded)
        )
        attention = approx_exp2(scores)
        if self._visible.shape != attention.shape:
            self._visible = _tile_columns(
                (self._distance >= 0).astype(np.float32), len(embedded)
            )
        attention *= self._visible
        attention_total = attention.sum(axis=0)

        inputs = np.empty((2 * width + 1, len(query_inputs)), query_inputs.dtype)
        hidden = np.empty(
            (self.architecture.hidden + 1, len(query_inputs)), query_inputs.dtype
        )
        inputs[:width], inputs[-1], hidden[-1] = query_inputs.T, 1, 1
        attn_output = self._per_window(embedded.transpose(0, 2, 1), attention)
        np.multiply(attn_output, 1 / attention_total, out=inputs[width:-1])
        np.matmul(layers["hidden"], inputs, out=hidden[:-1])
        np.maximum(hidden, np.zeros(len(query_inputs), query_inputs.dtype), out=hidden)
        # Prescale the weights, which are far fewer than the logits. Power-of-two scaling is exact.
        exp_logits = _approx_exp2_prescaled(
            (layers["output"] * _exponent_scale(query_inputs.dtype)) @ hidden
        )
        return _Activations(
            rows,
            embedded,
            query_inputs,
            queries,
            attention,
            attention_total,
            inputs,
            hidden,
            exp_logits,
        )

    def _split(self, columns: np.ndarray) -> np.ndarray:
        """Return a view of ``columns`` grouped by window, with shape (windows, rows, stride)."""
        return columns.reshape(len(columns), -1, self.architecture.stride).transpose(
            1, 0, 2
        )

    def _per_window(self, matrices: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Multiply each window's matrix by that window's columns (batched matmul)."""
        product = np.empty((matrices.shape[1], columns.shape[1]), columns.dtype)
        np.matmul(matrices, self._split(columns), out=self._split(product))
        return product


def approx_exp2(exponents: np.ndarray) -> np.ndarray:
    """Approximate ``2 ** exponents``: exact at integers and linearly interpolated between them.

    The result's bit pattern is the biased exponent in fixed point (Schraudolph, 1999), so this
    takes only a few vector instructions on any processor. ``exponents`` is overwritten.
    """
    exponents *= _exponent_scale(exponents.dtype)
    return _approx_exp2_prescaled(exponents)


def _exponent_scale(dtype: np.dtype) -> float:
    """Return how much incrementing the exponent adds to the bit pattern of a ``dtype`` float."""
    return 2.0 ** np.finfo(dtype).nmant


def _approx_exp2_prescaled(exponents: np.ndarray) -> np.ndarray:
    """Compute ``approx_exp2`` for exponents already multiplied by ``_exponent_scale``."""
    scale = _exponent_scale(exponents.dtype)
    flat = exponents.ravel()
    limit = _EXPONENT_LIMIT * scale
    rows = flat.reshape(-1, exponents.shape[-1])
    # Clip to keep results finite and positive. This is rarely needed, so checking first is cheaper.
    if flat.max() > limit:
        np.minimum(flat, limit, out=flat)
    if len(underflow_rows := np.flatnonzero(rows.min(axis=1) < -limit)):
        rows[underflow_rows] = rows[underflow_rows].clip(-limit, limit)
    flat += (np.finfo(flat.dtype).maxexp - 1) * scale
    np.copyto(flat.view(f"i{flat.itemsize}"), flat, casting="unsafe")
    return flat.reshape(exponents.shape)


def _tile_columns(matrix: np.ndarray, repeats: int) -> np.ndarray:
    return matrix.repeat(repeats, axis=0).reshape(len(matrix), -1)


def approx_exp2_derivative(
    powers: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return the derivative of ``approx_exp2`` from its outputs: each floored to a power of two."""
    out = np.empty(powers.shape, powers.dtype) if out is None else out
    masks = np.full(2, -1 << np.finfo(powers.dtype).nmant, f"i{powers.itemsize}")
    # Bit masking costs the same per word at any word size, so use the widest that fits.
    word = masks.dtype if powers.nbytes % 8 else np.int64
    np.bitwise_and(
        powers.ravel().view(word), masks.view(word)[0], out=out.ravel().view(word)
    )
    return out


def _assign_balanced_groups(probs: np.ndarray, n_groups: int) -> np.ndarray:
    """Split ``probs`` into contiguous groups and return each element's group index.

    Each group greedily takes an equal share of the remaining probability mass.
    """
    cdf = np.cumsum(probs)
    group_starts = np.zeros(len(probs), np.intp)
    start = 0
    for groups_left in range(n_groups, 1, -1):
        assigned = cdf[start] - probs[start]
        start = max(
            start + 1,
            np.searchsorted(cdf - probs / 2, assigned + (1 - assigned) / groups_left),
        )
        if start >= len(probs):
            break
        group_starts[start] = 1
    return np.cumsum(group_starts)
