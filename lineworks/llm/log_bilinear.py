"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (NCE).

The predicted vector is the sum of the preceding units' embeddings, each scaled by position-specific weights. A unit's
logit is its dot product with that vector, plus a bias and its log frequency. The softmax is factored into a class
and a unit within the class, so exact normalisation takes two small matrix products instead of one over all units.
"""

from itertools import pairwise

import numpy as np

from lineworks.llm.logistic import sigmoid
from lineworks.llm.words import sizes_to_offsets, concat_ranges

CONTEXT = 3
CLASS_SIZE = 64
NOISE_SAMPLES = 8
LEARNING_RATE = 0.2

# Groups of same-class tokens share noise samples, so the NCE logits can be computed as a batched matrix product.
_GROUP_TOKENS = 32
_GROUPS_PER_STEP = 64
_TOKENS_PER_MATMUL = 1024
# Probability floor for the padding slots in the last class.
_EPSILON = 1e-20


class LogBilinear:
    """A model over the units `0..len(counts) - 1`, sorted by descending count. Unit `u` is in class `u // 64`.

    All parameters are rows of `weights`, in order: unit output embeddings, class embeddings, unit context embeddings
    and position weights. The last column of an output row is its bias.
    """

    def __init__(self, counts: np.ndarray, embedding_dim: int):
        n_classes = -(-len(counts) // CLASS_SIZE)
        by_class = np.pad(
            counts.astype(float), (0, n_classes * CLASS_SIZE - len(counts))
        ).reshape(n_classes, -1)
        self.class_shares = by_class.sum(axis=1) / by_class.sum()
        self.unit_shares = by_class / by_class.sum(axis=1, keepdims=True)
        self.first_class = by_class.size
        self.first_context = by_class.size + n_classes
        self.weights = np.zeros(
            (self.first_context + len(counts) + CONTEXT, embedding_dim), np.float32
        )
        # Output embeddings start at zero, so the untrained model predicts the unigram distribution.
        rng = np.random.default_rng(0)
        self.weights[self.first_context : -CONTEXT] = rng.normal(
            0, 0.05, (len(counts), embedding_dim)
        )
        self.weights[-CONTEXT:] = 0.5

    def log_probabilities(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each unit given its column of `contexts`."""
        outputs = self.weights[: self.first_context].copy()
        log_probs = np.empty(len(units))
        outputs[:, -1] += np.log(
            np.append(self.unit_shares, self.class_shares).clip(_EPSILON)
        )
        order, offsets = self._by_class(units, np.arange(len(units)))
        contexts = contexts.take(order, axis=1)
        indices_in_class = units[order] % CLASS_SIZE
        for class_id, (low, high) in enumerate(pairwise(offsets)):
            unit_vectors = outputs[class_id * CLASS_SIZE :][:CLASS_SIZE]
            class_vectors = outputs[self.first_class :]
            for start in range(low, high, _TOKENS_PER_MATMUL):
                batch = slice(start, min(start + _TOKENS_PER_MATMUL, high))
                predicted = self._predict(self._context_vectors(contexts[:, batch])).T
                in_class_log_probs = _log_softmax_at(
                    unit_vectors @ predicted, indices_in_class[batch]
                )
                log_probs[order[batch]] = in_class_log_probs + _log_softmax_at(
                    class_vectors @ predicted, class_id
                )
        return log_probs

    def train(
        self,
        contexts: np.ndarray,
        units: np.ndarray,
        grad_sq_sum: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad pass over the shuffled tokens. `grad_sq_sum` accumulates squared gradients in place."""
        order, offsets = self._by_class(units, rng.permutation(len(units)))
        groups_per_class = -(-np.diff(offsets) // _GROUP_TOKENS)
        slots = np.full(groups_per_class.sum() * _GROUP_TOKENS, -1)
        slots[
            concat_ranges(
                sizes_to_offsets(groups_per_class)[:-1] * _GROUP_TOKENS,
                np.diff(offsets),
            )
        ] = order
        slots = rng.permutation(slots.reshape(-1, _GROUP_TOKENS))
        samples = self._class_and_noise(units[slots[:, 0]] // CLASS_SIZE, rng)
        contexts = contexts.take(slots, axis=1)
        units = units[slots]
        for start in range(0, len(slots), _GROUPS_PER_STEP):
            batch = slice(start, start + _GROUPS_PER_STEP)
            gradient = self._gradient(
                contexts[:, batch], units[batch], slots[batch] >= 0, samples[batch]
            )
            grad_sq_sum += gradient * gradient
            gradient *= LEARNING_RATE
            gradient /= np.sqrt(grad_sq_sum)
            self.weights += gradient

    def _by_class(
        self, units: np.ndarray, token_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `token_indices` sorted by class, and the offset of each class."""
        classes = (units[token_indices] // CLASS_SIZE).astype(np.uint16)
        sizes = np.bincount(classes, minlength=len(self.class_shares))
        return token_indices[np.argsort(classes, kind="stable")], sizes_to_offsets(
            sizes
        )

    def _context_vectors(self, contexts: np.ndarray) -> np.ndarray:
        return self.weights[self.first_context :].take(contexts, axis=0)

    def _predict(self, context_vectors: np.ndarray) -> np.ndarray:
        predicted = sum(
            vectors * scale
            for vectors, scale in zip(context_vectors, self.weights[-CONTEXT:])
        )
        predicted[..., -1] = 1
        return predicted

    def _class_and_noise(
        self, classes: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the `weights` row indices of each group's true class, noise classes and in-class noise units."""
        shape = (len(classes), NOISE_SAMPLES)
        noise_classes = rng.choice(len(self.class_shares), shape, p=self.class_shares)
        unit_cdf = self.unit_shares.cumsum(axis=1)[classes, None, :-1]
        noise_units = classes[:, None] * CLASS_SIZE + (
            unit_cdf < rng.random((*shape, 1))
        ).sum(axis=2)
        return np.column_stack(
            [self.first_class + classes, self.first_class + noise_classes, noise_units]
        )

    def _gradient(
        self,
        contexts: np.ndarray,
        units: np.ndarray,
        mask: np.ndarray,
        samples: np.ndarray,
    ) -> np.ndarray:
        """Compute the NCE log-likelihood gradient for the tokens' classes and units. `mask` is false for padding."""
        # Model scores include the log of the noise distribution, which cancels out of these log odds.
        log_n_noise = np.float32(np.log(NOISE_SAMPLES))
        context_vectors = self._context_vectors(contexts)
        predicted = self._predict(context_vectors)
        sample_vectors = self.weights.take(samples, axis=0)
        target_vectors = self.weights.take(units, axis=0)
        sample_grad = -sigmoid(
            predicted @ sample_vectors.transpose(0, 2, 1) - log_n_noise
        )
        sample_grad[..., 0] += 1
        sample_grad[~mask] = 0
        target_grad = (
            sigmoid(log_n_noise - np.einsum("gtd,gtd->gt", predicted, target_vectors))
            * mask
        )[..., None]
        predicted_grad = sample_grad @ sample_vectors + target_grad * target_vectors
        predicted_grad[..., -1] = 0

        gradient = np.zeros_like(self.weights)
        _scatter_add(gradient, samples, sample_grad.transpose(0, 2, 1) @ predicted)
        _scatter_add(gradient, units, target_grad * predicted)
        for position, scale in enumerate(self.weights[-CONTEXT:]):
            _scatter_add(
                gradient,
                self.first_context + contexts[position],
                predicted_grad * scale,
            )
        gradient[-CONTEXT:] = np.einsum("cgtd,gtd->cd", context_vectors, predicted_grad)
        return gradient


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each vector to its row of `table` in place. Repeated indices accumulate."""
    flat_indices = (
        row_indices.reshape(-1, 1).astype(np.intp) * table.shape[1]
        + np.arange(table.shape[1])
    ).ravel()
    # `add.at` is 30x slower on arrays with an unpickled dtype, such as those of a broadcast model.
    np.add.at(
        table.ravel().view(table.dtype.type),
        flat_indices,
        vectors.ravel().view(vectors.dtype.type),
    )


def _log_softmax_at(logits: np.ndarray, target_rows: np.ndarray | int) -> np.ndarray:
    """Return the column-wise log-softmax at `target_rows`. Overwrites `logits`."""
    logits -= logits.max(axis=0)
    return logits[target_rows, np.arange(logits.shape[1])] - np.log(
        np.exp(logits, out=logits).sum(axis=0)
    )
