"""The warehouse: the ``compounds`` table and its views, fully replaced by each load.

Loads follow the write-audit-publish pattern: a new table version is staged and validated before
the catalog is pointed at it, so readers never see a partial write or data that failed validation.
"""

import logging
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from assaymill.errors import MissingInputError, UsageError, VerificationError
from assaymill.functions.druglikeness import is_validated
from assaymill.jobs.clean import read_cleaned
from assaymill.operators.columns import non_finite_as_null
from assaymill.plans import loading, reports
from assaymill.schemas import LOAD_OUTCOMES, WAREHOUSE_COMPOUNDS
from assaymill.session import run_concurrently
from assaymill.sources.files import join_path, create_folder, qualify_path
from assaymill.sources.published import publish
from assaymill.sources.scratch import scratch_scope
from assaymill.sources.versioned import Commit, VersionedTable

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "assaymill"


class Warehouse:
    """A warehouse stored in ``folder`` and registered in the catalog as ``database``."""

    def __init__(
        self, spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE
    ) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise UsageError(f"not a plain database name: {database!r}")
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._database = database
        self._loads = VersionedTable(
            spark, join_path(self._folder, "loads"), LOAD_OUTCOMES, "outcome"
        )

    def load(self, cleaned_zone: str, file_format: str) -> DataFrame:
        """Validate the cleaned zone's rows, overwrite the table with them, and return the table.

        Rows that violate a constraint are quarantined with a reason. The table and quarantine are
        two partitions of a single write, so the zone is read once and both commit atomically.
        """
        observation = Observation()
        cleaned_df = read_cleaned(self._spark, cleaned_zone, file_format)
        observed_df = cleaned_df.observe(observation, count("*").alias("n_rows"))
        with self._loads.staged(loading.validate_for_load(observed_df)) as staged_df:
            self._verify(staged_df, observation.get["n_rows"])
        self.register()
        return self.table()

    def register(self) -> None:
        """Point the catalog at the latest load, creating the database, table and views as needed.

        Sessions without a persistent catalog call this to access a warehouse from an earlier run.
        """
        table = self._name(reports.TABLE)
        partition_path = join_path(
            self._latest_load().location, f"outcome={loading.LOADED}"
        )
        # The partition does not exist if the load had no valid rows.
        create_folder(self._spark, partition_path)
        location = _quote_sql_string(partition_path)
        # Use a separate database directory so that dropping the database does not delete data.
        db_location = _quote_sql_string(join_path(self._folder, "catalog"))
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._database}` LOCATION {db_location}"
        )
        if self._spark.catalog.tableExists(table):
            self._spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        else:
            # The DEFAULT clause applies to the last column, load_timestamp.
            columns = f"{WAREHOUSE_COMPOUNDS.toDDL()} DEFAULT current_timestamp()"
            self._spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet LOCATION {location}"
            )
        for view in reports.VIEWS:
            definition = reports.view_definition(view, self._database)
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {self._name(view)} AS {definition}"
            )

    def table(self, name: str = reports.TABLE) -> DataFrame:
        """Read the table or one of its views through the catalog."""
        return self._spark.table(self._name(name))

    def stored_rows(self) -> DataFrame:
        """Read the table directly from storage, bypassing the catalog."""
        return loading.select_loaded_rows(self._loads.read([self._latest_load()]))

    def quarantine(self) -> DataFrame:
        """Return the rows rejected by the latest load."""
        return loading.select_rejected_rows(self._loads.read())

    def top_three(self) -> DataFrame:
        """Return the top three ranks from the ranking view."""
        return self.table(reports.RANKING_VIEW).filter(col("potency_rank") <= 3)

    def account_for(self, raw_df: DataFrame) -> DataFrame:
        """Write and return per-target row counts reconciled to ``raw_df``; raise on a mismatch."""
        summary = self.table(reports.SUMMARY_VIEW)
        reconciliation = publish(
            loading.load_account(raw_df, self.quarantine(), self.table(), summary),
            join_path(self._folder, "load_account"),
        )
        assert_no_violations(
            loading.find_count_mismatches(reconciliation), "the load does not balance"
        )
        return reconciliation

    @scratch_scope()
    def _verify(self, staged_df: DataFrame, n_read: int) -> None:
        """Check row counts, primary key uniqueness and view consistency; raise on failure."""
        loaded_df = loading.select_loaded_rows(staged_df)

        def check_views() -> None:
            top_three = reports.select_most_potent(
                non_finite_as_null(loaded_df).filter(is_validated())
            )
            mismatches = loading.find_view_mismatches(
                loaded_df, reports.summarize(loaded_df), top_three
            )
            assert_no_violations(mismatches, "the views disagree with the table")

        n_loaded, n_rejected, _ = run_concurrently(
            self._spark,
            lambda: loading.LOAD_CONSTRAINTS.check_primary_key(loaded_df),
            lambda: loading.select_rejected_rows(staged_df).count(),
            check_views,
        )
        message = (
            f"of {n_read} rows, {n_loaded} were loaded and {n_rejected} quarantined"
        )
        if n_loaded + n_rejected != n_read:
            raise VerificationError(message)
        logger.info(message)

    def _latest_load(self) -> Commit:
        commits = self._loads.commits()
        if not commits:
            raise MissingInputError(f"no table has been loaded into {self._folder}")
        return commits[-1]

    def _name(self, name: str) -> str:
        return f"`{self._database}`.{name}"


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def assert_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``VerificationError`` with ``message`` and the first row of ``violations``, if any."""
    violation = violations.first()
    if violation:
        raise VerificationError(f"{message}: {violation.asDict()}")
