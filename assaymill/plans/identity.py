"""Conflicts between names and structures that deduplication by name hides or misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from assaymill.functions.numeric import finite_or_null
from assaymill.functions.text import blank_as_null
from assaymill.operators.columns import union_tables
from assaymill.operators.components import connected_components
from assaymill.operators.dedupe import first_per_key, prefilter_groups
from assaymill.operators.group_quantiles import group_quantiles
from assaymill.operators.joins import Lookup
from assaymill.operators.moments import is_non_constant
from assaymill.plans.cleaning import has_structure
from assaymill.sources.scratch import materialize


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return conflict statistics for names whose rows differ in structure, target or potency."""
    rows = raw.filter(isnotnull("name")).withColumns(
        {"smiles": blank_as_null(col("smiles")), "pic50": finite_or_null(col("pic50"))}
    )
    candidates = prefilter_groups(rows, "name", count("*") > 1, "row_id")
    name_stats = candidates.groupBy("name").agg(
        count("*").alias("n_rows"),
        count_distinct("smiles").alias("n_structures"),
        count_distinct("target").alias("n_targets"),
        count("pic50").alias("n_potencies"),
        min_by("pic50", "row_id").alias("first_pic50"),
        F.min("pic50").alias("min_pic50"),
        F.max("pic50").alias("max_pic50"),
    )
    low, high = col("min_pic50"), col("max_pic50")
    has_conflict = (col("n_structures") > 1) | (col("n_targets") > 1) | (low < high)
    conflicts = materialize(name_stats.filter(has_conflict), "conflicts")

    # Compute quantiles only for the few names whose median cannot be derived from min and max.
    needs_median = conflicts.filter((low < high) & (col("n_potencies") > 2)).select(
        "name"
    )
    potencies = Lookup.of(needs_median).attach(rows, ["name"], "row_id", "left_semi")
    potencies = materialize(potencies.select("name", "row_id", "pic50"), "potencies")
    medians = group_quantiles(potencies, ["name"], ["pic50"], {"median": 0.5}, "row_id")
    return conflicts.join(medians, "name", "left").select(
        "name",
        "n_rows",
        "n_structures",
        "n_targets",
        "first_pic50",
        low,
        coalesce("pic50_median", low / 2 + high / 2).alias("median_pic50"),
        high,
    )


def shared_structures(raw: DataFrame) -> DataFrame:
    """Return the structures that were submitted under more than one name."""
    rows = prefilter_groups(
        _filter_named_structures(raw), "smiles", is_non_constant("name"), "row_id"
    )
    is_name_group = isnotnull("name")
    return (
        rows.groupingSets(
            [("smiles", "name"), ("smiles", "target")], "smiles", "name", "target"
        )
        .agg(count("*").alias("n_rows"), F.min("row_id").alias("row_id"))
        .groupBy("smiles")
        .agg(
            F.sum(when(is_name_group, col("n_rows"))).alias("n_rows"),
            count("name").alias("n_names"),
            count("target").alias("n_targets"),
            F.min("row_id").alias("first_row_id"),
            min_by("name", when(is_name_group, col("row_id"))).alias("first_name"),
        )
        .filter(col("n_names") > 1)
    )


def build_identity_groups(raw: DataFrame) -> DataFrame:
    """Assign each name to a group of names connected through shared structures."""
    rows = _filter_named_structures(raw).select("row_id", "name", "smiles")
    structures = first_per_key(
        rows, ["smiles"], ["row_id"], is_shared=is_non_constant("name")
    )
    # Most structures have a single name and are only counted, so skip materializing their SMILES.
    structures = materialize(
        structures.withColumn("smiles", when(col("is_shared"), col("smiles"))),
        "structures",
    )
    shared = structures.filter("is_shared").select(
        "smiles", col("row_id").alias("structure")
    )
    pairs = (
        Lookup.of(shared).attach(rows, ["smiles"], "row_id").select("name", "structure")
    )

    combined = union_tables(
        rows.select("name", "row_id"),
        structures.select("name", lit(True).alias("brought_structure")),
        _find_name_components(materialize(pairs.distinct(), "uses")),
    )
    name_stats = combined.groupBy("name").agg(
        F.min("row_id").alias("row_id"),
        count("brought_structure").alias("n_brought"),
        F.max("component").alias("component"),
    )
    return _with_group_stats(materialize(name_stats, "names"))


def _filter_named_structures(raw: DataFrame) -> DataFrame:
    return raw.filter(isnotnull("name") & has_structure())


def _find_name_components(pairs: DataFrame) -> DataFrame:
    """Find the connected ``component`` of each name from distinct (name, structure) pairs.

    The graph nodes are structures. Each name adds edges only from its structures to its minimum
    structure id, so edges never outnumber pairs, however many names share a structure.
    """
    min_structures = Lookup.of(
        pairs.groupBy("name").agg(F.min("structure").alias("node"))
    )
    edges = min_structures.attach(pairs, ["name"], "structure").select(
        "structure", "node"
    )
    assigned = connected_components(edges).attach(
        min_structures.rows, ["node"], "name", "left"
    )
    return assigned.select("name", coalesce("component", "node").alias("component"))


def _with_group_stats(name_stats: DataFrame) -> DataFrame:
    """Add component statistics to each name; names without a component form singleton groups."""
    linked = name_stats.filter(isnotnull("component"))
    groups = linked.groupBy("component").agg(
        F.min("row_id").alias("group_id"),
        min_by("name", "row_id").alias("group_name"),
        count("*").alias("n_names"),
        F.sum("n_brought").alias("n_structures"),
    )
    members = Lookup.of(groups).attach(
        linked.select("name", "component"), ["component"], "name"
    )
    singletons = name_stats.filter(isnull("component")).select(
        "name",
        col("row_id").alias("group_id"),
        col("name").alias("group_name"),
        lit(1).alias("n_names"),
        col("n_brought").alias("n_structures"),
    )
    return members.drop("component").unionByName(singletons)
