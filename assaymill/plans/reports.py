"""The warehouse's views and standing reports.

They are defined once, in the ``sql`` folder, so that analysts can run the same text by hand.
``compounds`` is a table with the warehouse's columns; :func:`as_compounds` makes one. The SQL
guards against infinities itself, so :func:`as_table` is enough for it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    struct,
)

from assaymill.functions.druglikeness import (
    CLASSIFICATIONS,
    derived_fields,
    is_highly_potent,
    is_validated,
)
from assaymill.functions.numeric import indicator
from assaymill.operators.columns import (
    aggregate_to_rows,
    alias_columns,
    non_finite_as_null,
)
from assaymill.operators.outliers import column_fences, outlier_flags
from assaymill.operators.ranking import top_per_group
from assaymill.plans.scripts import read_packaged_sql, split_script
from assaymill.schemas import OUTLIER_FLAGS, SCREENED_MEASURES

TABLE = "compounds"
FINITE_VIEW = "finite_compounds"
SUMMARY_VIEW = "compound_summary"
RANKING_VIEW = "potency_ranking"
STANDINGS_VIEW = "potency_standings"
# In the order in which they can be created: the ranking builds on the standings.
VIEWS = (FINITE_VIEW, SUMMARY_VIEW, STANDINGS_VIEW, RANKING_VIEW)
STANDING_REPORTS = read_packaged_sql("standing_reports")


def with_derived_fields(records: DataFrame) -> DataFrame:
    """Give ``records`` the derived fields that they do not store, from their finite measures.

    The stored columns stay as they are. Fields that a report does not use cost nothing.
    """
    missing = {
        name: rule
        for name, rule in derived_fields().items()
        if name not in records.columns
    }
    return _derive_from_finite(records, missing)


def to_finite_compounds(records: DataFrame) -> DataFrame:
    """:func:`as_table`, with NaN and infinite measures as null and without a class."""
    classes = {classes.column: classes.classify() for classes in CLASSIFICATIONS}
    missing = {
        name: rule
        for name, rule in derived_fields().items()
        if name not in records.columns
    }
    return non_finite_as_null(records).withColumns(missing | classes)


def with_outlier_flags(records: DataFrame) -> DataFrame:
    """Add the outlier flags unless they are stored. Finding the fences takes a look at the data."""
    if set(OUTLIER_FLAGS) <= set(records.columns):
        return records
    fences = column_fences(non_finite_as_null(records), SCREENED_MEASURES)
    return _derive_from_finite(records, outlier_flags(fences))


def _derive_from_finite(records: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    finite = non_finite_as_null(records.withColumn("_stored", struct("*")))
    return finite.select("_stored.*", *alias_columns(columns))


def view_definition(view: str, database: str | None = None) -> str:
    """The query behind ``view`` in ``database``, or among the session's temporary views."""
    prefix = f"`{database}`." if database else ""
    return read_packaged_sql(view).format(
        **{name: prefix + name for name in (TABLE, *VIEWS)}
    )


def register_temp_views(compounds: DataFrame) -> None:
    """Create or replace the temporary view ``compounds``, and the other views on top of it."""
    compounds.createOrReplaceTempView(TABLE)
    for view in VIEWS:
        compounds.sparkSession.sql(view_definition(view)).createOrReplaceTempView(view)


def evaluate_view(compounds: DataFrame, view: str) -> DataFrame:
    """What ``view`` would show on ``compounds``, without creating it."""
    sql = read_packaged_sql(view)
    sources = {
        name: evaluate_view(compounds, name) for name in VIEWS if f"{{{name}}}" in sql
    }
    return compounds.sparkSession.sql(sql, compounds=compounds, **sources)


def read_view(compounds: DataFrame, view: str) -> DataFrame:
    """Create or replace ``view`` as a temporary view on ``compounds``, and read through it."""
    evaluate_view(compounds, view).createOrReplaceTempView(view)
    return compounds.sparkSession.table(view)


def run_standard_report(compounds: DataFrame, name: str) -> DataFrame:
    """Run the standing report ``name`` on ``compounds``, leaving the session's views alone."""
    sql = {
        statement.name: statement.sql for statement in split_script(STANDING_REPORTS)
    }[name]
    views = {
        view: evaluate_view(compounds, view) for view in VIEWS if f"FROM {view}" in sql
    }
    sources = {TABLE: compounds, **views}
    bindings = ", ".join(f"{source} AS (TABLE {{{source}}})" for source in sources)
    return compounds.sparkSession.sql(f"WITH {bindings} ({sql})", **sources)


def summarize(compounds: DataFrame) -> DataFrame:
    """The rows of the summary view. ``compounds`` may be a stream."""
    return evaluate_view(compounds, SUMMARY_VIEW)


def select_most_potent(records: DataFrame, n: int = 3) -> DataFrame:
    """The ``records`` whose ``potency_rank`` in their target is at most ``n``."""
    rows = records.select("record_id", "name", "target", "pic50")
    return top_per_group(rows, ["target"], "pic50", n, "potency_rank", "record_id")


def top_three_per_target(compounds: DataFrame) -> DataFrame:
    """The ranking view's first three ranks, found without ranking the other compounds."""
    return (
        select_most_potent(compounds.filter(is_validated()))
        .orderBy(asc_nulls_last("target"), "potency_rank", "record_id")
        .drop("record_id")
    )


def top_candidates(records: DataFrame) -> DataFrame:
    """All compliant, highly potent compounds, validated or not, most potent first."""
    # On the stored column the condition reaches the files. Infinity passes it, so it is repeated.
    compounds = to_finite_compounds(records.filter(is_highly_potent()))
    return (
        compounds.filter(is_highly_potent() & (col("lipinski_compliant") == 1))
        .orderBy(desc("pic50"), "record_id")
        .select("name", "target", *SCREENED_MEASURES, "solubility_class")
    )


def headline_metrics(compounds: DataFrame) -> DataFrame:
    """The four figures that the analysis job announces, as text."""
    figures = {
        "Total Compounds": count("*"),
        "Lipinski Compliant": F.sum("lipinski_compliant"),
        "High Potency (>8.0)": F.sum(indicator(is_highly_potent())),
        "Unique Targets": count_distinct("target"),
    }
    lines = [(metric, figure.cast("string")) for metric, figure in figures.items()]
    return aggregate_to_rows(compounds, ("metric", "value"), lines)
