"""Maintain the per-target summary incrementally, as running totals that support retractions.

Subtracting a large value from a sum of doubles would leave its rounding error in the sum. To avoid
this, the integer parts, which sum exactly, are accumulated separately from the fractional parts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from assaymill.functions.numeric import sum_columns, any_of, percentage, round_to
from assaymill.operators.columns import alias_columns
from assaymill.plans.reports import to_finite_compounds
from assaymill.schemas import DOUBLE, LONG, TEXT, layout

# Decimal places for each measure averaged in the summary.
_MEAN_DECIMALS = {"pic50": 3, "logp": 3, "logs": 3, "mw": 1}
# Doubles represent integers exactly up to this limit.
_MAX_TURNOVER = 2.0**53
# A double has 16 significant digits and a mean must be accurate to 10 decimal places, which allows
# for the rounding error of this many fractional updates per value in the mean.
_MAX_UPDATES_PER_VALUE = 10_000

# n_moves counts all records ever added or retracted, and turnover sums their absolute values.
TOTALS_SCHEMA = layout(
    target=TEXT,
    n_compounds=LONG,
    n_lipinski_compliant=LONG,
    n_moves=LONG,
    turnover=DOUBLE,
    **{
        f"{measure}_{suffix}": data_type
        for measure in _MEAN_DECIMALS
        for suffix, data_type in (
            ("count", LONG),
            ("whole", DOUBLE),
            ("fraction", DOUBLE),
        )
    },
)


def compute_totals(records: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Aggregate ``records`` into per-target totals. Rows whose ``sign`` is -1 are retractions."""
    sign = lit(sign)
    values = {measure: coalesce(measure, lit(0.0)) for measure in _MEAN_DECIMALS}
    exprs = {
        "n_compounds": sign,
        "n_lipinski_compliant": sign * col("lipinski_compliant"),
        "n_moves": lit(1),
        "turnover": sum_columns(map(F.abs, values.values())),
    }
    for measure, value in values.items():
        exprs[f"{measure}_count"] = when(isnotnull(measure), sign).otherwise(0)
        exprs[f"{measure}_whole"] = sign * rint(value)
        exprs[f"{measure}_fraction"] = sign * (value - rint(value))
    return _sum_by_target(
        to_finite_compounds(records).select("target", *alias_columns(exprs))
    )


def apply_totals_delta(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` to ``totals`` and drop targets with no remaining compounds."""
    return _sum_by_target(totals.unionByName(delta)).filter(col("n_compounds") > 0)


def needs_recompute() -> Column:
    """Return whether accumulated rounding error could affect a target's summary.

    This happens when an extremely large value is corrected or nearly all its records are retracted.
    """
    min_count = col("n_moves") / _MAX_UPDATES_PER_VALUE
    low_counts = (
        col(f"{measure}_count").between(1, min_count) for measure in _MEAN_DECIMALS
    )
    return (col("turnover") > _MAX_TURNOVER) | any_of(low_counts)


def totals_to_summary(totals: DataFrame) -> DataFrame:
    """Convert running ``totals`` to rows of the summary view."""
    means = {}
    for measure, decimals in _MEAN_DECIMALS.items():
        total = col(f"{measure}_whole") + col(f"{measure}_fraction")
        means[f"avg_{measure}"] = round_to(
            try_divide(total, f"{measure}_count"), decimals
        )
    pct_compliant = percentage(col("n_lipinski_compliant"), col("n_compounds"))
    return totals.select(
        "target",
        "n_compounds",
        *alias_columns(means),
        "n_lipinski_compliant",
        round_to(pct_compliant, 1).alias("pct_lipinski"),
    )


def compute_totals_delta(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the change in totals from upserting ``revisions`` into ``records``.

    Both inputs must have one row per record_id. Revisions no newer than their record are ignored.
    """

    def pack_version(df: DataFrame, alias: str, sign: int) -> DataFrame:
        key = struct("revised_at", "revision_id").alias("age")
        payload = struct(
            lit(sign).alias("sign"), key, "target", *_MEAN_DECIMALS, "hba", "hbd"
        )
        return df.select("record_id", payload.alias(alias))

    matched = records.join(revisions.select("record_id"), "record_id", "left_semi")
    changes = (
        pack_version(revisions, "new", 1)
        .join(pack_version(matched, "old", -1), "record_id", "left")
        .filter(isnull("old") | (col("new.age") > col("old.age")))
        .select(
            inline(when(isnull("old"), array("new")).otherwise(array("new", "old")))
        )
    )
    return compute_totals(changes, col("sign"))


def _sum_by_target(df: DataFrame) -> DataFrame:
    return df.groupBy("target").agg(
        *(F.sum(name).alias(name) for name in TOTALS_SCHEMA.names[1:])
    )
