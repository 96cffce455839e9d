import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from featureworks.operators.profiling import column_correlations


def test_pairwise_correlations_match_pandas_on_wide_table_with_missing_values(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(900, 8)) @ rng.normal(size=(8, 200)) + rng.normal(
        size=(900, 200)
    )
    data[rng.random(data.shape) < 0.2] = np.nan
    pdf = pd.DataFrame(data, columns=[f"c.{n}" for n in range(200)])
    # Edge cases include a large offset, an outlier excluded from one pair, and a column that varies only where
    # another is missing.
    pdf["c.0"] += 1e7
    pdf.loc[5, ["c.1", "c.2"]] = [1e12, np.inf]
    pdf["c.3"] = np.where(pdf["c.4"].isna(), rng.normal(size=900), 0.1)
    pdf["c.5"], pdf["c.6"], pdf["c.7"], pdf["c.8"] = (
        np.nan,
        0.3,
        np.arange(900) // 300,
        -2 * pdf["c.9"],
    )
    pdf["c.10"] = np.arange(900) == 777
    for part in range(3):
        pq.write_table(
            pa.table(pdf[300 * part :][:300].reset_index(drop=True)),
            tmp_path / f"{part}.parquet",
        )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 128)
    try:
        actual = (
            column_correlations(spark.read.parquet(str(tmp_path)), list(pdf.columns))
            .toArrow()
            .to_pandas()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    finite_pdf = pdf.astype(float).replace(np.inf, np.nan)
    pair_indices = tuple(
        pdf.columns.get_indexer(actual[column])
        for column in ("earlier_column", "later_column")
    )
    assert sorted(zip(*pair_indices)) == list(zip(*np.triu_indices(200, 1)))
    expected = finite_pdf.corr().abs().to_numpy()
    non_null_mask = finite_pdf.notna().to_numpy(float)
    np.testing.assert_allclose(actual.abs_corr, expected[pair_indices], atol=1e-7)
    np.testing.assert_array_equal(
        actual.n, (non_null_mask.T @ non_null_mask)[pair_indices]
    )
    np.testing.assert_array_equal(
        actual.drop_later, np.triu(expected > 0.9, 1).any(axis=0)[pair_indices[1]]
    )
