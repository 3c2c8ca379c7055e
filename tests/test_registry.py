"""Test registry appends, upserts and incremental summary updates."""

import pytest

from assaymill.jobs.registry import IncrementalSummary, Registry
from assaymill.plans.reports import to_finite_compounds, summarize
from assaymill.schemas import COMPOUND_REGISTRY, COMPOUND_REVISIONS, RAW_COMPOUNDS
from tests.compare import assert_same_rows, collect_tuples
from tests.tables import INF, make_df, raw_row, record, revision

RECORDS = [
    record(1, hba=6, mw=1e18),
    record(2, hba=7),
    record(9_999, hba=None, target="K2"),
]
REVISIONS = [
    revision(10, 1, day=5, name="latest"),
    revision(11, 1, day=2, name="earlier"),
    revision(12, 1, day=9, name=None),
    revision(12, 1, day=9, name=None),
    revision(13, 9_999, day=1, name="lower id", target="K3"),
    revision(14, 9_999, day=1, name="higher id", target=None, pic50=None),
    revision(15, 7, day=1, name="inserted", pic50=INF),
]


@pytest.fixture
def open_registry(spark, tmp_path):
    """Return a factory that reopens the same working copy, simulating a process restart."""
    return lambda: Registry(make_df(spark, COMPOUND_REGISTRY, RECORDS), str(tmp_path))


@pytest.fixture
def revisions(spark):
    return lambda rows: make_df(spark, COMPOUND_REVISIONS, rows)


def test_append_continues_id_sequence_and_skips_duplicates(spark, open_registry):
    rows = [
        raw_row(1, "c2"),
        raw_row(2, "x" * 101),
        raw_row(3, "new", hba=None),
        raw_row(4, "new"),
    ]
    original_rows = collect_tuples(open_registry().read())

    def append(submitted_rows):
        appended_df = open_registry().append_new(
            make_df(spark, RAW_COMPOUNDS, submitted_rows)
        )
        return collect_tuples(appended_df.select("record_id", "name", "hba"))

    assert append(rows) == [("MOL_10000", "new", 7)]
    assert append([*rows, raw_row(5, "newer")]) == [("MOL_10001", "newer", 5)]

    registry = open_registry()
    assert registry.read().count() == 5
    assert_same_rows(registry.read().filter("name NOT LIKE 'new%'"), original_rows)
    rejected_df = registry.rejected_submissions.read()
    assert collect_tuples(rejected_df.select("row_id", "reason")) == [
        (2, "name:too_long")
    ]


@pytest.mark.parametrize("merge", [Registry.upsert, Registry.upsert_deferred])
def test_upsert_keeps_latest_valid_revision_and_is_idempotent(
    open_registry, revisions, merge
):
    merge(open_registry(), revisions(REVISIONS))
    merged_rows = collect_tuples(open_registry().read())
    merge(
        open_registry(),
        revisions([*REVISIONS, revision(16, 1, day=4, name="late and old")]),
    )

    registry = open_registry()
    assert_same_rows(registry.read(), merged_rows)
    assert_same_rows(
        registry.read().select("name", "revision_id"),
        [("latest", 10), ("c2", None), ("higher id", 14), ("inserted", 15)],
    )
    rejected_df = registry.rejected_revisions.read()
    assert collect_tuples(rejected_df.select("revision_id", "reason")) == [
        (12, "name:not_null")
    ]


def test_incremental_summary_handles_updates_target_changes_and_replays(
    open_registry, revisions
):
    for batch in (REVISIONS[:5], REVISIONS[4:], REVISIONS):
        summary = IncrementalSummary(open_registry())
        summary.upsert(revisions(batch))
        assert_same_rows(
            summary.read(), summarize(to_finite_compounds(open_registry().read()))
        )
    assert_same_rows(
        summary.read().select("target", "avg_mw"), [("K1", 400.0), (None, 400.0)]
    )


def test_stale_summary_is_recomputed(open_registry, revisions):
    IncrementalSummary(open_registry()).catch_up()
    open_registry().upsert_deferred(revisions(REVISIONS))

    summary = IncrementalSummary(open_registry())
    summary.upsert(revisions(REVISIONS))

    assert_same_rows(
        summary.read(), summarize(to_finite_compounds(open_registry().read()))
    )
