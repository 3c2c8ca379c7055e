"""Test submission and revision queries against hand-computed results on synthetic data."""

import random
from datetime import timedelta

import pytest

from assaymill.jobs.consolidate import consolidate_submissions
from assaymill.jobs.registry import Registry
from assaymill.plans import changes, deliveries, screening, targets
from assaymill.plans.consensus import consolidate
from assaymill.plans.instruments import detect_delivery_faults
from assaymill.queries.inputs import raw_compounds
from assaymill.queries.submissions import compound_identity_groups
from assaymill.schemas import (
    COMPOUND_REGISTRY,
    COMPOUND_REVISIONS,
    KINASE_PANEL,
    KINASE_TARGETS,
    LAB_READINGS,
    RAW_COMPOUNDS,
    RAW_FILES,
)
from tests.compare import assert_same_rows, count_rows_read, collect_tuples
from tests.tables import (
    INF,
    NAN,
    BASE_TIMESTAMP,
    make_df,
    raw_row,
    record,
    revision,
    submitted_file,
    write_tables,
)


def test_selectivity_never_compares_kinase_with_itself(spark):
    results = [
        ("one", "A", 9.0),
        (" ONE", "a / B", 7.0),
        ("one", "C", 5.0),
        ("one", "D", INF),
        ("dual", "A/B/", 8.0),
        ("single", "A", 9.0),
        ("single", "A/a ", 6.0),
        ("single", "", 4.0),
        *((blank, kinase, 7.0) for blank in (None, "", " ") for kinase in "AB"),
    ]
    panel_df = make_df(
        spark, KINASE_PANEL, [(n, *result) for n, result in enumerate(results)]
    )
    assert_same_rows(
        screening.selectivity(panel_df),
        [("ONE", "A", 8.0, "B", 1.0), ("dual", "A", 8.0, "B", 0.0)],
    )


def test_delivery_drift_detects_batch_containing_all_outliers(spark):
    rows = [raw_row(n, "c", batch_id=1) for n in range(16)]
    rows += [raw_row(n, "c", batch_id=2, mw=0.4) for n in range(16, 20)]
    drift_df = deliveries.delivery_drift(make_df(spark, RAW_COMPOUNDS, rows)).filter(
        "measure = 'mw'"
    )
    # The overall outlier rate is 20%, so the z-scores are (0 - 3.2) / 1.6 and (4 - 0.8) / 0.8.
    assert_same_rows(drift_df, [(1, "mw", 16, 0, -2.0), (2, "mw", 4, 4, 4.0)])


def test_delivery_faults_are_distinguished_from_isolated_outliers(spark):
    gauss = random.Random(2).gauss
    faults = {
        1: lambda n: {"mw": gauss(0.4, 0.05)},
        2: lambda n: {"pic50": gauss(7 + n / 150, 1)},
        3: lambda n: {"logs": None},
        4: lambda n: {} if n % 20 else {"logp": -999.0, "mw": INF, "logs": NAN},
    }
    readings = [
        {"reading_id": 1000 * batch + n, "batch_id": batch, "mw": gauss(400, 50)}
        | {"pic50": gauss(7, 1), "logp": gauss(2, 1), "logs": gauss(-4, 1)}
        | (faults[batch](n) if batch in faults else {})
        for batch in range(12)
        for n in range(300)
    ]
    verdicts_df = detect_delivery_faults(make_df(spark, LAB_READINGS, readings))
    assert_same_rows(
        verdicts_df.filter("verdict != 'sound'").select(
            "batch_id", "measure", "verdict"
        ),
        [(1, "mw", "shifted"), (2, "pic50", "drifting"), (3, "logs", "missing")],
    )
    assert verdicts_df.count() == 12 * 4
    assert detect_delivery_faults(make_df(spark, LAB_READINGS, [])).isEmpty()


def test_only_identical_files_are_flagged_as_resubmitted(spark):
    bodies = ["a\n", "a\r\n", "a\n", "", "a\n", ""]
    files_df = make_df(
        spark, RAW_FILES, [submitted_file(n, body) for n, body in enumerate(bodies)]
    )
    duplicates_df = deliveries.find_resubmitted_files(files_df).select(
        "file_id", "first_file_id", "n_copies"
    )
    assert_same_rows(duplicates_df, [(2, 0, 3), (4, 0, 3), (5, 3, 2)])


def test_unlisted_kinases_get_suggestion_when_normalized_symbol_matches(spark):
    symbols = ["A", "A/Z", "Z/Z", " a", None]
    records_df = make_df(
        spark, COMPOUND_REGISTRY, [record(n, target=t) for n, t in enumerate(symbols)]
    )
    catalog_df = make_df(spark, KINASE_TARGETS, [("A", "lipid")])
    assert_same_rows(
        targets.find_unlisted_symbols(records_df, catalog_df),
        [("Z", 2, None), (" a", 1, "A")],
    )


def test_long_chain_of_linked_names_forms_one_identity_group(spark, tmp_path):
    edges = [
        raw_row(n, f"name {n // 2}", smiles=f"C{(n + 1) // 2}") for n in range(6000)
    ]
    groups_df = compound_identity_groups(
        spark, write_tables(tmp_path, raw_compounds=edges)
    )
    assert groups_df.count() == 3000 and groups_df.drop("name").distinct().count() == 1


@pytest.fixture
def registry(spark):
    return make_df(
        spark, COMPOUND_REGISTRY, [record(1), record(2, logp=NAN), record(3)]
    )


@pytest.fixture
def revisions(spark):
    rows = [
        revision(10, 1, day=5, pic50=9.0, target="K2"),
        revision(11, 1, day=2, pic50=8.0),
        revision(11, 1, day=2, pic50=8.0),
        revision(12, 1, day=2, pic50=8.0),
        revision(13, 1, day=9, name=None),
        revision(14, 2, day=1, logp=None),
        revision(15, 4, day=3),
    ]
    return make_df(spark, COMPOUND_REVISIONS, rows)


def test_diff_revisions_classifies_changed_unchanged_and_new_records(
    registry, revisions
):
    assert_same_rows(
        changes.diff_revisions(revisions, registry),
        [
            ("MOL_0001", 10, "changed", "target,pic50"),
            ("MOL_0002", 14, "same", None),
            ("MOL_0004", 15, "new", None),
        ],
    )


def test_write_history_records_each_change_once_and_is_idempotent(
    registry, revisions, tmp_path
):
    day = [BASE_TIMESTAMP + timedelta(days=n) for n in range(6)]
    Registry(registry, str(tmp_path)).write_history(revisions)
    reopened_registry = Registry(registry, str(tmp_path))

    history_df = reopened_registry.write_history(revisions)

    assert_same_rows(
        history_df.select(history_df.columns[:7]),
        [
            ("MOL_0001", 1, None, day[0], day[2], False, None),
            ("MOL_0001", 2, 11, day[2], day[5], False, "pic50"),
            ("MOL_0001", 3, 10, day[5], None, True, "target,pic50"),
            ("MOL_0002", 1, None, day[0], None, True, None),
            ("MOL_0003", 1, None, day[0], None, True, None),
            ("MOL_0004", 1, 15, day[3], None, True, None),
        ],
    )
    rejected_df = reopened_registry.rejected_revisions.read().select(
        "revision_id", "reason"
    )
    assert collect_tuples(rejected_df) == [(13, "name:not_null")]


@pytest.mark.parametrize("large_groups", [False, True])
def test_consolidation_merges_compound_name_variants(spark, tmp_path, large_groups):
    rows = [
        raw_row(1, " Café‑1", smiles=" ", target="K2", pic50=4.0, hba=1),
        raw_row(2, "café-1", smiles="CN", pic50=7.0, hba=2),
        raw_row(3, "CAFÉ-1", smiles="CC", pic50=INF, hba=4),
        raw_row(4, "CAFÉ-1", smiles=None, target=None, pic50=8.0, hba=9),
        raw_row(5, "alone", target=None, pic50=NAN),
        raw_row(6, "formless", smiles=""),
        raw_row(7, "\t"),
    ]
    raw_df = make_df(spark, RAW_COMPOUNDS, rows)

    records_df, assignments_df = (
        consolidate(raw_df, 1)
        if large_groups
        else consolidate_submissions(raw_df, str(tmp_path))
    )

    assert_same_rows(
        records_df.drop("logp", "logs", "mw", "tpsa", "hbd"),
        [
            (1, " Café‑1", "CN", 7.5, 3.0, "K1", 4, 3),
            (5, "alone", "CCO", None, 5.0, None, 1, 1),
        ],
    )
    merged_rows = [(row_id, 1, None) for row_id in (1, 2, 3, 4)]
    unmerged_rows = [(5, 5, None), (6, None, "no_structure"), (7, None, "blank_name")]
    assert_same_rows(assignments_df, merged_rows + unmerged_rows)


def test_consolidation_avoids_extra_scans_of_single_row_compounds(spark, tmp_path):
    rows = [raw_row(row_id, f"c{row_id % 990}") for row_id in range(1000)]
    raw_df = raw_compounds(spark, write_tables(tmp_path / "tables", raw_compounds=rows))

    n_read = count_rows_read(
        spark, lambda: consolidate_submissions(raw_df, str(tmp_path / "consensus"))
    )

    # Expect two scans to identify compounds, plus one each for the records and the assignments.
    assert len(rows) < n_read < 4.5 * len(rows)


@pytest.mark.parametrize("small_group_rows", [2, 1000])
def test_consolidation_handles_duplicate_ids_and_missing_strings(
    any_scale, small_group_rows
):
    rows = [
        raw_row(1, "twice", smiles="K1", pic50=6.0),
        raw_row(1, "twice", smiles="K1", pic50=6.0),
        raw_row(2, "Twice", pic50=9.0),
        raw_row(3, "aimless", target=None, smiles=None),
        raw_row(None, "aimless", target=None, pic50=8.5),
        raw_row(5, "formless", smiles=None),
        raw_row(6, "formless", smiles=" "),
        raw_row(7, None),
        raw_row(7, None),
    ]

    records_df, assignments_df = consolidate(
        make_df(any_scale, RAW_COMPOUNDS, rows), small_group_rows
    )

    assert_same_rows(
        records_df.select(
            "first_row_id", "name", "smiles", "pic50", "target", "n_rows"
        ),
        [(1, "twice", "K1", 6.0, "K1", 3)] * 2 + [(3, "aimless", "CCO", 8.0, None, 2)],
    )
    merged_rows = [
        (1, 1, None),
        (1, 1, None),
        (2, 1, None),
        (3, 3, None),
        (None, 3, None),
    ]
    no_smiles_rows = [(5, None, "no_structure"), (6, None, "no_structure")]
    assert_same_rows(
        assignments_df, merged_rows + no_smiles_rows + [(7, None, "blank_name")] * 2
    )
