"""Data quality and volume reports for submitted rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    lit,
    min_by,
    sha2,
    sqrt,
    struct,
    substring_index,
    trunc,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from assaymill.functions.druglikeness import is_candidate
from assaymill.functions.numeric import sum_columns, indicator, percentage, round_to
from assaymill.functions.text import blank_as_null
from assaymill.functions.time import utc_date
from assaymill.operators.columns import (
    double_literal,
    alias_columns,
    nan_as_null,
    struct_array,
    union_tables,
)
from assaymill.operators.dedupe import first_per_key
from assaymill.operators.joins import Lookup
from assaymill.operators.outliers import column_fences
from assaymill.plans.cleaning import has_structure
from assaymill.schemas import MEASURES, SCREENED_MEASURES
from assaymill.sources.scratch import materialize

# A row is late if it arrives more than this many hours after it was measured.
LATE_AFTER_HOURS = 48
# 2**14 registers give a standard error of 0.8%.
_SKETCH_SIZE_BITS = 14


def dropped_rows(raw: DataFrame) -> DataFrame:
    """List each row that cleaning drops, the reason, and whether it could restore a lost name."""
    is_blank = col("is_blank")
    name_lost = col("name_lost")
    is_duplicate = col("row_id") != col("first_row_id")
    df = raw.select("row_id", "batch_id", "name", (~has_structure()).alias("is_blank"))
    first_rows = first_per_key(
        df.drop("batch_id"), ["name"], ["row_id"], n_rows=count("*")
    )
    affected_names = first_rows.filter((col("n_rows") > 1) | is_blank).select(
        "name", col("row_id").alias("first_row_id"), is_blank.alias("name_lost")
    )
    joined = Lookup.of(affected_names).attach(df, ["name"], "row_id")
    return joined.filter(is_duplicate | is_blank).select(
        "row_id",
        "batch_id",
        "name",
        "first_row_id",
        when(is_duplicate, "duplicate").otherwise("blank_smiles").alias("reason"),
        name_lost,
        (name_lost & ~is_blank).alias("could_replace"),
    )


def batch_quality(raw: DataFrame) -> DataFrame:
    """Count each batch's retained rows, their missing values, and its dropped rows by reason.

    Avoids joining each row to the first row of its name. Each name is attributed to the batch where
    it first appears, along with its duplicates in that batch. Other rows count as seen elsewhere.
    """
    names_in_batch = (
        nan_as_null(raw)
        .groupBy("name", "batch_id")
        .agg(
            F.min("row_id").alias("row_id"),
            count("*").alias("n_own"),
            min_by(has_structure(), "row_id").alias("is_kept"),
            min_by(_count_missing_measures(), "row_id").alias("n_gaps"),
        )
    )
    first_occurrences = first_per_key(names_in_batch, ["name"], ["row_id"])
    batch_sizes = raw.groupBy("batch_id").agg(count("*").alias("n_rows"))

    is_kept = col("is_kept")
    n_rows = F.sum("n_rows")
    n_kept = count_if(is_kept)
    return (
        union_tables(batch_sizes, first_occurrences)
        .groupBy("batch_id")
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - count(is_kept)).alias("n_duplicates"),
            (n_rows - coalesce(F.sum("n_own"), lit(0))).alias("n_seen_elsewhere"),
            count_if(~is_kept).alias("n_blank"),
            n_kept.alias("n_kept"),
            F.sum(when(is_kept, col("n_gaps")).otherwise(0)).alias("n_gaps"),
            percentage(n_kept, n_rows).alias("pct_kept"),
        )
    )


def delivery_drift(raw: DataFrame) -> DataFrame:
    """Compare each batch's outlier count with the overall outlier rate, per screened measure.

    A wrong unit or instrument drift affects a whole batch, which row-level flags do not reveal.
    ``z_score`` is the observed minus the expected outlier count, in binomial standard errors.
    """
    df = nan_as_null(raw)
    counts = {}
    for measure, fences in column_fences(df, SCREENED_MEASURES).items():
        n_outliers = F.sum(fences.flag(col(measure))).alias("n_outliers")
        counts[measure] = struct(count(measure).alias("n_values"), n_outliers)
    batch_counts = materialize(
        df.groupBy("batch_id").agg(*alias_columns(counts)), "deliveries"
    )
    overall_rates = batch_counts.agg(
        *(
            try_divide(F.sum(f"{name}.n_outliers"), F.sum(f"{name}.n_values"))
            for name in counts
        )
    ).first()

    report_rows = []
    for measure, rate in zip(counts, map(double_literal, overall_rates)):
        n_values = col(f"{measure}.n_values")
        n_outliers = col(f"{measure}.n_outliers")
        z_score = try_divide(
            n_outliers - n_values * rate, sqrt(n_values * rate * (1 - rate))
        )
        report_rows.append((measure, n_values, n_outliers, round_to(z_score, 3)))
    report = inline(
        struct_array(("measure", "n_values", "n_outliers", "z_score"), report_rows)
    )
    return batch_counts.select("batch_id", report).filter(col("n_values") > 0)


def find_resubmitted_files(files: DataFrame) -> DataFrame:
    """Find files that are exact duplicates of an earlier file by comparing SHA-256 digests."""
    digest = sha2("body", 256).alias("digest")
    digests = materialize(files.select("file_id", "file_name", digest), "digests")
    counts = digests.groupBy("digest").agg(
        F.min("file_id").alias("first_file_id"), count("*").alias("n_copies")
    )
    duplicates = Lookup.of(counts.filter(col("n_copies") > 1)).attach(
        digests, ["digest"], "file_id"
    )
    return duplicates.filter(col("file_id") != col("first_file_id")).drop("digest")


def daily_quality(raw: DataFrame) -> DataFrame:
    """Count rows, late rows, blank SMILES, missing values and candidates per UTC measurement day.

    ``raw`` may be a stream. There is no watermark, so late rows always count toward their day.
    """
    delay_micros = unix_micros("received_at") - unix_micros("measured_at")
    return (
        nan_as_null(raw)
        .groupBy(utc_date(col("measured_at")).alias("measured_day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(delay_micros > LATE_AFTER_HOURS * 3600 * 10**6).alias("n_late"),
            count_if(~has_structure()).alias("n_blank_smiles"),
            F.sum(_count_missing_measures()).alias("n_missing_values"),
            count_if(is_candidate()).alias("n_candidates"),
        )
    )


def estimate_distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate the number of distinct names, structures and targets per UTC month and overall.

    The overall row merges the monthly HyperLogLog sketches, so the input is scanned only once.
    """
    string_cols = {
        "n_names": col("name"),
        "n_structures": blank_as_null(col("smiles")),
        "n_targets": col("target"),
    }
    # Hash the values first, because the sketches skip empty strings, which must be counted here.
    sketches = {
        name: hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _SKETCH_SIZE_BITS
        )
        for name, column in string_cols.items()
    }
    month = trunc(utc_date(col("received_at")), "month")
    monthly = (
        raw.groupBy(month.alias("month"))
        .agg(count("*").alias("n_rows"), *alias_columns(sketches))
        .select(
            substring_index("month", "-", 2).alias("period"), "n_rows", *string_cols
        )
    )
    overall = monthly.agg(
        lit("all"), coalesce(F.sum("n_rows"), lit(0)), *map(hll_union_agg, string_cols)
    )
    estimates = {
        name: least(hll_sketch_estimate(name), "n_rows") for name in string_cols
    }
    return monthly.union(overall).withColumns(estimates)


def _count_missing_measures() -> Column:
    return sum_columns(indicator(isnull(measure)) for measure in MEASURES)
