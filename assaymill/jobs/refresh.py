"""Full refresh pipeline: land, clean, load and analyse. Resumable after any interruption.

Each start creates a numbered run. A stage is complete only once it has written a marker for that
run, which happens after all its output is written and verified. A new run ignores markers from
earlier runs, so stale output is never treated as current.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from assaymill.errors import MissingInputError
from assaymill.jobs.analyse import analyse, read_target_summary
from assaymill.jobs.clean import clean_files, read_cleaned
from assaymill.jobs.land import land
from assaymill.jobs.warehouse import DEFAULT_DATABASE, Warehouse
from assaymill.operators.columns import alias_columns
from assaymill.sources.files import join_path, create_marker, list_names
from assaymill.sources.raw_zone import RawZone

logger = logging.getLogger(__name__)

STAGES = ("land", "clean", "load", "analyse")
_STARTED = "started"


class RefreshPipeline:
    """Rebuilds all datasets under ``root`` from the submissions at ``source``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        root: str,
        database: str = DEFAULT_DATABASE,
    ) -> None:
        self._spark = spark
        self._source = source
        self._markers = join_path(root, "_runs")
        self.raw_zone = join_path(root, "landing")
        self.cleaned_zone = join_path(root, "cleaned")
        self.reports = join_path(root, "reports")
        self.warehouse = Warehouse(spark, join_path(root, "warehouse"), database)

    def start(self, stop_after: str = STAGES[-1]) -> DataFrame:
        """Start a new run and execute its stages. See :meth:`resume`."""
        run_id, _ = self._progress()
        self._mark(run_id + 1, _STARTED)
        return self.resume(stop_after)

    def resume(self, stop_after: str = STAGES[-1]) -> DataFrame:
        """Execute the latest run's pending stages in order. A stage failure aborts the run.

        Returns one row per stage with a ``reused`` flag and its output row count, ``n_rows``.
        """
        _, completed = self._progress()
        if "load" in completed:
            self.warehouse.register()
        stage_stats = []
        for stage in STAGES[: STAGES.index(stop_after) + 1]:
            self.run_stage(stage)
            exprs = {
                "stage": lit(stage),
                "reused": lit(stage in completed),
                "n_rows": count("*"),
            }
            stage_stats.append(self._output(stage).agg(*alias_columns(exprs)))
        return reduce(DataFrame.union, stage_stats)

    def run_stage(self, stage: str) -> None:
        """Execute a stage of the latest run if still pending. Upstream stages must be complete."""
        run_id, completed = self._progress()
        if stage in completed:
            return
        next_stage = STAGES[len(completed)]
        if stage != next_stage:
            raise MissingInputError(
                f"cannot {stage}: stage {next_stage} is not finished"
            )
        logger.info("run %d: %s", run_id, stage)
        match stage:
            case "land":
                land(self._spark, self._source, self.raw_zone)
            case "clean":
                clean_files(self._spark, self.raw_zone, self.cleaned_zone)
            case "load":
                self.warehouse.load(self.cleaned_zone, "csv")
            case "analyse":
                analyse(self.warehouse.stored_rows(), self.reports)
        self._mark(run_id, stage)

    def _output(self, stage: str) -> DataFrame:
        match stage:
            case "land":
                return RawZone(self._spark, self.raw_zone).listing()
            case "clean":
                return read_cleaned(self._spark, self.cleaned_zone, "csv")
            case "load":
                return self.warehouse.table()
            case _:
                return read_target_summary(self._spark, self.reports)

    def _progress(self) -> tuple[int, list[str]]:
        """Return the latest run's id and its completed stages."""
        markers = [name.split("_") for name in list_names(self._spark, self._markers)]
        latest_run_id = max((int(run_id) for run_id, _ in markers), default=0)
        events = {event for run_id, event in markers if int(run_id) == latest_run_id}
        return latest_run_id, [stage for stage in STAGES if stage in events]

    def _mark(self, run_id: int, event: str) -> None:
        create_marker(self._spark, join_path(self._markers, f"{run_id:06d}_{event}"))
