"""Means and covariances of a small set of columns: the sufficient statistics for linear models."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Row count, column means and population covariance matrix."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_column_moments(df: DataFrame, columns: list[str]) -> Moments:
    """Compute the moments of columns with no missing values.

    ``df`` is read twice, so it should be a scan or a checkpoint.

    Values are shifted by an arbitrary reference row, which avoids catastrophic cancellation and
    gives constant columns a covariance of exactly 0. Grouping by matrix row means that d columns
    need d aggregates instead of d^2, and only d rows are collected to the driver.
    """
    ref_row = df.select(*columns).first()
    if ref_row is None:
        return Moments(
            0, np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
        )

    shifted_df = df.select(
        *[(F.col(name) - ref_row[name]).alias(name) for name in columns]
    )
    products = F.array(*[F.avg(F.col("value") * F.col(name)) for name in columns])
    matrix_rows = (
        shifted_df.select(
            "*", F.posexplode(F.array(*columns)).alias("position", "value")
        )
        .groupBy("position")
        .agg(F.count("*"), F.avg("value"), products)
        .collect()
    )
    _, counts, means, mean_products = map(np.array, zip(*sorted(matrix_rows)))
    return Moments(
        int(counts[0]),
        np.array(ref_row) + means,
        mean_products - np.outer(means, means),
    )


def compute_pairwise_moments(df: DataFrame, columns: list[str]) -> Moments:
    """Compute the moments of nullable columns from pairwise-complete observations.

    ``df`` should be a scan or a checkpoint. It does not need to contain any complete rows.

    Means and variances use all non-null values of a column. Each correlation uses the rows where
    both columns are non-null, and is 0 if there are none or either column is constant in them.
    Pairwise estimates can be inconsistent, which produces negative eigenvalues. These are replaced
    by their absolute values, so the variance in that direction reflects the size of the conflict.
    """
    stat_exprs = [
        F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in columns
    ]
    n, *column_stats = df.agg(F.count("*"), *stat_exprs).first()
    mean = np.array([average or 0.0 for average, _, _ in column_stats])
    stddev = np.array(
        [std if is_varying else 0.0 for _, std, is_varying in column_stats]
    )
    varying_idx = np.flatnonzero(stddev)
    if not len(varying_idx):
        return Moments(n, mean, np.zeros((len(columns), len(columns))))

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((4, len(varying_idx), len(varying_idx)))
        for batch in batches:
            z_scores = (batch.to_numpy(dtype=float) - mean[varying_idx]) / stddev[
                varying_idx
            ]
            not_null = (~np.isnan(z_scores)).astype(float)
            z_scores = np.nan_to_num(z_scores)
            sums[:3] += (
                np.stack([not_null, z_scores, z_scores**2]).transpose(0, 2, 1)
                @ not_null
            )
            sums[3] += z_scores.T @ z_scores
        yield pd.DataFrame({"cell": np.arange(sums.size), "total": sums.ravel()})

    totals = (
        df.select(*[columns[i] for i in varying_idx])
        .mapInPandas(compute_partial_sums, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
        .collect()
    )
    counts, *sums = np.array(sorted(totals))[:, 1].reshape(
        4, len(varying_idx), len(varying_idx)
    )
    means, squares, products = np.array(sums) / np.maximum(counts, 1)
    scale = np.sqrt(
        np.maximum(squares - means**2, 0) * np.maximum(squares - means**2, 0).T
    )
    correlation = np.divide(
        products - means * means.T, scale, 0 * scale, where=scale > 1e-6
    )

    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.ix_(varying_idx, varying_idx)] = (
        eigenvectors * np.abs(eigenvalues) @ eigenvectors.T
    )
    return Moments(n, mean, covariance * np.outer(stddev, stddev))


def build_z_score_columns(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Compute column statistics and return expressions that scale to zero mean and unit variance.

    A constant column becomes 0.
    """
    column_stats = df.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in columns
        ]
    ).first()
    return {
        name: (F.col(name) - mean) / stddev if is_varying and stddev else F.lit(0.0)
        for name, (mean, stddev, is_varying) in zip(columns, column_stats)
    }
