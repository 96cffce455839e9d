"""Incremental pairwise second moments and batched ridge regression from covariance matrices."""

import numpy as np

# Features are treated as collinear when their correlation matrix has a relative eigenvalue below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-13
# This many rows are usually enough to show that a column is not constant.
_MIN_INFORMATIVE_ROWS = 32


def ridge_slopes(covariances: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return ridge coefficients per covariance matrix, or NaN if it is not finite. The last column is the target."""
    is_finite = np.isfinite(covariances).all(axis=(1, 2))
    covariances = np.where(is_finite[:, None, None], covariances, 0)
    gram = covariances[:, :-1, :-1] + penalties[:, None, None] * np.eye(
        covariances.shape[1] - 1
    )
    norms = np.sqrt(np.einsum("nii->ni", gram))
    norms[norms == 0] = 1
    inverse = np.linalg.pinv(
        gram / norms[:, :, None] / norms[:, None, :],
        _COLLINEARITY_TOLERANCE,
        hermitian=True,
    )
    slopes = np.einsum("nij,nj->ni", inverse, covariances[:, :-1, -1] / norms) / norms
    return np.where(is_finite[:, None], slopes, np.nan)


class PairMoments:
    """Accumulator for the moments of each column pair over pairwise-complete rows.

    Entry ``[j, k]`` of each matrix describes column ``j`` over rows where column ``k`` is also present: the count
    ``n``, the ``mean``, and the centred sums of ``squares`` and of ``products`` with column ``k``. ``low`` and ``high``
    are two observed values that are equal only if the column is constant over those rows.
    """

    def __init__(self, width: int):
        self.n, self.mean, self.squares, self.products = np.zeros((4, width, width))
        self.low = np.full((width, width), np.inf)
        self.high = np.full((width, width), -np.inf)

    def add(self, rows: np.ndarray) -> None:
        """Update the moments with a batch using four masked matrix products. Non-finite values count as missing."""
        is_finite = np.isfinite(rows)
        mask = is_finite.astype(float)
        # Centre on the median to avoid precision loss from a large offset or from an outlier that a pair excludes.
        sorted_values = np.sort(np.where(is_finite, rows, np.nan), axis=0)
        median = np.nan_to_num(
            sorted_values[(is_finite.sum(axis=0) - 1) // 2, np.arange(rows.shape[1])]
        )
        shifted = np.where(is_finite, rows - median, 0)
        n = mask.T @ mask
        offset = shifted.T @ mask / np.maximum(n, 1)
        delta = median[:, None] + offset - self.mean
        batch_weight = n / np.maximum(self.n + n, 1)
        self.squares += (
            (shifted**2).T @ mask - n * offset**2 + self.n * batch_weight * delta**2
        )
        self.products += (
            shifted.T @ shifted
            - n * offset * offset.T
            + self.n * batch_weight * delta * delta.T
        )
        self.mean += batch_weight * delta
        self.n += n
        for row_slice in (slice(_MIN_INFORMATIVE_ROWS), slice(None)):
            self._seek_differences(rows[row_slice], is_finite[row_slice])

    def _seek_differences(self, rows: np.ndarray, is_finite: np.ndarray) -> None:
        is_constant = (self.low >= self.high) & (self.n > 0)
        for column in np.flatnonzero(is_constant.any(axis=1)):
            paired_columns = np.flatnonzero(is_constant[column])
            values = np.where(
                is_finite[:, paired_columns] & is_finite[:, [column]],
                rows[:, [column]],
                np.nan,
            )
            self.low[column, paired_columns] = np.fmin(
                self.low[column, paired_columns], np.fmin.reduce(values)
            )
            self.high[column, paired_columns] = np.fmax(
                self.high[column, paired_columns], np.fmax.reduce(values)
            )
