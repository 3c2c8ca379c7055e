"""Deterministic, exact-size stratified sampling for a small number of strata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, floor, log2, row_number, when, xxhash64


def sample_strata(
    df: DataFrame,
    stratum_col: str,
    labels: Sequence[str],
    id_col: str,
    sample_size: int,
) -> DataFrame:
    """Sample ``sample_size`` rows from each stratum in ``labels``, or all rows if it has fewer.

    Selects the rows with the lowest hashes of the unique ``id_col``, so the sample does not depend
    on partitioning or row order. ``weight`` is the number of rows each sampled row represents.

    A first pass counts the hashes by bit length to find a threshold that retains just enough rows,
    so only about twice the sample size is ever sorted.
    """
    id_hash = xxhash64(id_col).bitwiseAND(2**63 - 1)
    eligible = df.filter(col(stratum_col).isin(*labels)).withColumn(
        "_digits", floor(log2(id_hash + 1.0))
    )
    counts = eligible.groupBy("_digits", stratum_col).count().collect()

    totals = dict.fromkeys(labels, 0)
    thresholds = dict.fromkeys(labels, 0)
    for n_bits, label, count in sorted(counts):
        if totals[label] < sample_size:
            thresholds[label] = n_bits
        totals[label] += count

    def lookup_by_stratum(values: dict[str, float]) -> Column:
        return coalesce(
            *(when(col(stratum_col) == label, values[label]) for label in labels)
        )

    weights = {label: max(total / sample_size, 1.0) for label, total in totals.items()}
    window = Window.partitionBy(stratum_col).orderBy(id_hash, id_col)
    return (
        eligible.filter(col("_digits") <= lookup_by_stratum(thresholds))
        .withColumn("_draw", row_number().over(window))
        .filter(col("_draw") <= sample_size)
        .select(*df.columns, lookup_by_stratum(weights).alias("weight"))
    )
