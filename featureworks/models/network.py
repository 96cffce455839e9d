"""A neural network regressor, which MLlib does not provide.

Each epoch computes the full-batch gradient: every task sums the gradients of its rows and the partial sums are added,
so the result does not depend on partitioning. The weights are then updated with one resilient backpropagation (Rprop)
step, which suits full-batch gradients (Riedmiller and Braun, "A Direct Adaptive Method for Faster Backpropagation
Learning", 1993).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop

from featureworks.kernels.blocks import Block, to_matrix
from featureworks.kernels.network import (
    compute_errors_and_gradient,
    init_weights,
    predict,
)
from featureworks.models.blocks import Blocks, aggregate_blocks
from featureworks.models.features import feature_count, is_labelled
from featureworks.models.stopping import Patience

_FIRST_STEP = 0.02
_STEP_GROWTH = 1.2
_STEP_DECAY = 0.5
_LARGEST_STEP = 1.0
# Small enough for a batch's activations to fit in a CPU core's cache.
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class NeuralRegressor:
    """A neural network trained on labels standardised by ``label_mean`` and ``label_scale``."""

    sizes: Sequence[int]
    weights: np.ndarray
    label_mean: float
    label_scale: float

    @property
    def prediction(self) -> Column:
        weights, sizes = self.weights, self.sizes

        @arrow_udf("double")
        def forward(features: pa.Array) -> pa.Array:
            return pa.array(
                predict(
                    weights, sizes, features.flatten().to_numpy().reshape(-1, sizes[0])
                )
            )

        return (
            forward(vector_to_array(col("features"))) * self.label_scale
            + self.label_mean
        )


def fit_neural_regressor(
    matrix: DataFrame,
    holdout: Column,
    hidden_sizes: Sequence[int] = (32, 16),
    patience: Patience = Patience(6, min_gain=0.01),
    l2: float = 1e-4,
    seed: int = 0,
) -> tuple[NeuralRegressor, list[dict]]:
    """Train with squared loss on the labelled rows outside ``holdout``, stopping early on the holdout loss.

    Returns the best model and a history of ``train_mse`` and ``valid_mse`` per ``pass_no``, starting at 0. If the
    holdout is empty, early stopping uses the training loss.
    """
    labelled_df = matrix.where(is_labelled())
    mean, stddev = (
        labelled_df.where(~holdout).agg(avg("label"), stddev_pop("label")).first()
    )
    sizes = [feature_count(matrix), *hidden_sizes, 1]
    initial_model = NeuralRegressor(
        sizes, init_weights(sizes, seed), mean or 0.0, stddev or 1.0
    )
    examples = labelled_df.select(
        vector_to_array(col("features")).alias("x"),
        ((col("label") - initial_model.label_mean) / initial_model.label_scale).alias(
            "y"
        ),
        holdout.alias("held_out"),
    )
    with _packed(examples, sizes) as blocks:
        return _train(blocks, initial_model, patience, l2)


def _packed(examples: DataFrame, sizes: Sequence[int]) -> Blocks:
    """Bit-pack the examples into blocks.

    Most inputs are indicators, so 0 and 1 take two bits each and only other values are stored in full.
    """

    def pack(batch: pa.RecordBatch) -> Block:
        x = to_matrix(batch["x"], sizes[0])
        non_binary = (x != 0) & (x != 1)
        packed = {
            "ones": np.packbits(x == 1, axis=1).T,
            "others": np.packbits(non_binary, axis=1).T,
            "values": x[non_binary],
        }
        return packed | {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in ("y", "held_out")
        }

    return Blocks(examples, pack, examples.count(), effort=sizes[1])


def _train(
    examples: Blocks, initial_model: NeuralRegressor, patience: Patience, l2: float
) -> tuple[NeuralRegressor, list[dict]]:
    models = [initial_model]
    history = []
    losses = []
    step_sizes = _FIRST_STEP
    prev_direction = 0
    while True:
        gradient, metrics = _compute_gradient_and_losses(examples, models[-1])
        history.append({"pass_no": len(history), **metrics})
        losses.append(metrics["valid_mse"] or metrics["train_mse"] or 0.0)
        best_round, stop_round = patience.stopping_point(losses)
        if stop_round:
            return models[best_round - 1], history
        direction = np.sign(gradient + l2 * models[-1].weights)
        sign_product = direction * prev_direction
        step_factors = np.select(
            [sign_product > 0, sign_product < 0], [_STEP_GROWTH, _STEP_DECAY], 1
        )
        step_sizes = np.minimum(step_sizes * step_factors, _LARGEST_STEP)
        prev_direction = np.where(sign_product < 0, 0, direction)
        models.append(
            replace(
                models[-1], weights=models[-1].weights - step_sizes * prev_direction
            )
        )


def _compute_gradient_and_losses(
    examples: Blocks, model: NeuralRegressor
) -> tuple[np.ndarray, dict[str, float | None]]:
    """Return the mean gradient over the training rows, along with the training and validation MSE."""
    weights = model.weights
    sizes = model.sizes
    batch_size = _ROWS_PER_BATCH

    def compute_partial_sums(blocks: Iterable[Block]) -> np.ndarray:
        gradient = np.zeros_like(weights)
        row_counts = np.zeros(2)
        squared_errors = np.zeros(2)
        for block in blocks:
            ones, non_binary = (
                np.unpackbits(block[name].T, axis=1, count=sizes[0])
                for name in ("ones", "others")
            )
            inputs = ones.astype(float, order="C")
            inputs[non_binary.view(bool)] = block["values"]
            for start in range(0, len(inputs), batch_size):
                x, y, held_out = (
                    array[start : start + batch_size]
                    for array in (inputs, block["y"], block["held_out"])
                )
                errors, batch_gradient = compute_errors_and_gradient(
                    weights, sizes, x, y, ~held_out
                )
                row_counts += np.bincount(held_out, minlength=2)
                squared_errors += np.bincount(held_out, errors**2, minlength=2)
                gradient += batch_gradient
        return np.concatenate([row_counts, squared_errors, gradient])

    (sums,) = aggregate_blocks([examples], [compute_partial_sums])
    row_counts, squared_errors, gradient = np.split(sums, [2, 4])
    losses = {
        name: float(sse / count) * model.label_scale**2 if count else None
        for name, sse, count in zip(
            ["train_mse", "valid_mse"], squared_errors, row_counts
        )
    }
    return gradient / max(row_counts[0], 1), losses
