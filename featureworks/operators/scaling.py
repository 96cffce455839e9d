"""Feature scaling and binning: per-column statistics fitted in one pass and applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop, when

from featureworks.functions.columns import finite
from featureworks.functions.numbers import bucket_index, literal_at
from featureworks.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class Bins:
    """Right-closed bins defined by ascending ``edges``. The first and last edges bound the fitted range."""

    column: str
    edges: Sequence[float | None]

    @property
    def index(self) -> Column:
        """The 0-based bin index. Values outside the fitted range fall in the first or last bin."""
        return bucket_index(finite(self.column), self.edges[1:-1])

    @property
    def lower_edge(self) -> Column:
        return literal_at(self.edges, self.index).cast("double")

    @property
    def upper_edge(self) -> Column:
        return literal_at(self.edges, self.index + 1).cast("double")


@dataclass(frozen=True)
class Scale:
    """Statistics of a column's finite values; all are ``None`` if it has no finite values."""

    column: str
    mean: float | None
    deviation: float | None
    minimum: float | None
    maximum: float | None

    @property
    def standard(self) -> Column:
        """The z-score, ``(x - mean) / population standard deviation``; 0 for a constant column."""
        offset = self._offset_from(self.mean)
        if self.minimum == self.maximum or not self.deviation:
            return when(offset.isNotNull(), 0.0)
        return offset / self.deviation

    @property
    def min_max(self) -> Column:
        """The min-max scaled value, ``(x - min) / (max - min)``, not clipped; null for a constant column."""
        if self.minimum == self.maximum:
            return lit(None).cast("double")
        return self._offset_from(self.minimum) / (self.maximum - self.minimum)

    def equal_width_bins(self, n_bins: int) -> Bins:
        if self.minimum == self.maximum:
            return Bins(self.column, [self.minimum, self.maximum])
        return Bins(self.column, equal_width_edges(self.minimum, self.maximum, n_bins))

    def _offset_from(self, origin: float | None) -> Column:
        return finite(self.column) - lit(origin).cast("double")


def equal_width_edges(minimum: float, maximum: float, n_bins: int) -> list[float]:
    return [minimum + (maximum - minimum) * i / n_bins for i in range(n_bins)] + [
        maximum
    ]


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit a ``Scale`` for each column in a single aggregation."""
    agg_funcs = [avg, stddev_pop, F.min, F.max]
    agg_exprs = [
        array(*[func(finite(name).cast("double")) for func in agg_funcs])
        for name in columns
    ]
    return (
        {
            name: Scale(name, *stats)
            for name, stats in zip(columns, df.agg(*agg_exprs).first())
        }
        if columns
        else {}
    )


def quantile_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, Bins]:
    """Fit up to ``n_bins`` bins per column with edges at exact quantiles. Duplicate edges are merged."""
    quantiles = exact_quantiles(df, columns, [i / n_bins for i in range(n_bins + 1)])
    return {
        name: Bins(
            name, [minimum, *sorted(set(inner_edges) - {minimum, maximum}), maximum]
        )
        for name, (minimum, *inner_edges, maximum) in quantiles.items()
    }
