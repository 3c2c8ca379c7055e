"""Chart datasets, ready for any plotting tool."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    format_string,
    inline,
    isnotnull,
    when,
)

from assaymill.functions.druglikeness import RULE_OF_FIVE_LIMITS, is_validated
from assaymill.functions.numeric import all_not_null, ceil_to_multiple, round_to
from assaymill.operators.columns import struct_array
from assaymill.operators.sampling import sample_strata

# Legend labels for the scatter panels.
COMPLIANT = "compliant"
VIOLATION = "violation"
# The measures plotted against potency, and the bin size along each axis.
BIN_WIDTHS = {"logp": 0.25, "mw": 25.0}
BIN_HEIGHT = 0.25
SAMPLE_SIZE = 1000


def target_potency_chart(summary: DataFrame) -> DataFrame:
    """Return mean potency and a bar label for each target in ``summary``, in ascending order."""
    label = format_string("%.2f", round_to(col("avg_pic50"), 2))
    return summary.select(
        "target", "avg_pic50", when(isnotnull("avg_pic50"), label).alias("bar_label")
    ).orderBy(asc_nulls_last("avg_pic50"), "target")


def solubility_chart(compounds: DataFrame) -> DataFrame:
    """Count validated compounds per observed solubility class, sorted by descending count."""
    return (
        compounds.filter(is_validated() & isnotnull("solubility_class"))
        .groupBy("solubility_class")
        .agg(
            count("*").alias("n_compounds"),
            count("*").cast("string").alias("bar_label"),
        )
        .orderBy(desc("n_compounds"), "solubility_class")
    )


def scatter_points(compounds: DataFrame) -> DataFrame:
    """Return one point per validated record and panel, with the panel's Rule of Five limit."""
    return _to_panel_points(compounds).select(
        "record_id", "panel", "x", "pic50", "category", "cutoff"
    )


def scatter_grid(compounds: DataFrame) -> DataFrame:
    """Count the points in 2D bins. Bins include their upper edges, so none spans a cutoff."""
    return (
        _to_panel_points(compounds)
        .groupBy(
            "panel",
            ceil_to_multiple(col("x"), col("cell_width")).alias("x_upper"),
            ceil_to_multiple(col("pic50"), BIN_HEIGHT).alias("pic50_upper"),
            "category",
        )
        .agg(count("*").alias("n_compounds"))
    )


def scatter_sample(compounds: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Return a weighted per-category sample of the validated records plottable in both panels."""
    axis_cols = ["pic50", *BIN_WIDTHS]
    plottable = _categorize_validated(compounds).filter(all_not_null(axis_cols))
    points = plottable.select("record_id", "category", *axis_cols)
    return sample_strata(
        points, "category", [COMPLIANT, VIOLATION], "record_id", sample_size
    )


def _categorize_validated(compounds: DataFrame) -> DataFrame:
    category = when(col("lipinski_compliant") == 1, COMPLIANT).otherwise(VIOLATION)
    return compounds.filter(is_validated()).withColumn("category", category)


def _to_panel_points(compounds: DataFrame) -> DataFrame:
    panels = struct_array(
        ("panel", "x", "cutoff", "cell_width"),
        [
            (measure, col(measure), float(RULE_OF_FIVE_LIMITS[measure]), width)
            for measure, width in BIN_WIDTHS.items()
        ],
    )
    return (
        _categorize_validated(compounds)
        .select("record_id", "pic50", "category", inline(panels))
        .filter(all_not_null(["x", "pic50"]))
    )
