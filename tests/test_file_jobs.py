"""Tests for the land, ingest, clean and export jobs. All files and data errors are synthetic."""

import csv

import pytest

from assaymill.errors import MissingInputError
from assaymill.jobs.clean import clean_files, read_log, read_quality_report
from assaymill.jobs.export import export_csv
from assaymill.jobs.ingest import ingest, ingest_csv_folder, ingest_lines
from assaymill.jobs.land import land
from assaymill.plans import intake
from assaymill.queries.inputs import raw_files
from assaymill.schemas import COMPOUND_REGISTRY, RAW_FILES
from assaymill.sources.raw_zone import RawZone
from assaymill.sources.tables import table_location
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.tables import HEADER, EDGE_CASE_TEXTS, make_df, record, submitted_file

FIRST_FILE = f"""{HEADER}
alpha,CC,8.5,2,-3,400,80,6,1,K1
beta, ,7,2,-3,400,80,6,1,K1
gamma,CN,>10,3,-5,420,90,7,2,K1
delta,CO,7.5,NA,-4,440,70,,1,K2
too,many,7,2,-3,400,80,6,1,K1,cells
"""
SECOND_FILE = """TARGET,NAME,SMILES,PIC50,LOGP,LOGS,MW,TPSA,HBA,HBD
K1,alpha,CCC,1,1,1,1,1,1,1
K1,beta,CS,7,2,-3,400,80,6,1
K2,"eps, ""5\"\"",CF,6.5,4,-7,900,60,11,1
K2,zeta,CI,7,6,-1,460,100,2,6
K2,"cut
"""


@pytest.fixture
def submissions(tmp_path):
    input_dir = tmp_path / "sent in"
    (input_dir / "week 2").mkdir(parents=True)
    (input_dir / "a.csv").write_text(FIRST_FILE)
    (input_dir / "week 2" / "b.csv").write_text(SECOND_FILE)
    (input_dir / "week 2" / "c.CSV").write_bytes(b"name;smiles\r\nnot UTF-8: \xff")
    return input_dir


def test_land_table_is_lossless_and_idempotent(spark, odd_data, tmp_path):
    source = table_location(odd_data, "raw_files")
    listing = collect_tuples(land(spark, source, str(tmp_path / "new")))

    assert_same_rows(land(spark, source, str(tmp_path / "new")), listing)
    assert len({key for _, key, _ in listing}) == len(listing)
    landed_df = RawZone(spark, str(tmp_path / "new")).files().select(RAW_FILES.names)
    assert_same_rows(landed_df, raw_files(spark, odd_data))


def test_land_directory_assigns_file_ids_in_path_order(spark, submissions, tmp_path):
    land(spark, str(submissions), str(tmp_path / "zone"))
    assert_same_rows(
        RawZone(spark, str(tmp_path / "zone"))
        .objects()
        .select("object_key", "content"),
        [
            ("raw/1/a.csv", FIRST_FILE.encode()),
            ("raw/2/b.csv", SECOND_FILE.encode()),
            ("raw/3/c.CSV", b"name;smiles\r\nnot UTF-8: \xff"),
        ],
    )


def test_hidden_empty_and_non_csv_files_are_not_skipped(spark, tmp_path):
    template = f"{HEADER}\n{{}},CC,7,2,-3,400,80,6,1,K1"
    valid_files = [".dot.csv", "_b.csv", "_old/d.csv", "_x=1.csv", "a.csv", "c.Csv"]
    contents = {name: template.format(name) for name in valid_files} | {
        "empty.csv": "",
        "notes.txt": "hello",
    }
    (tmp_path / "sent in" / "_old").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "sent in" / name).write_text(content)

    listing_df = land(spark, str(tmp_path / "sent in"), str(tmp_path / "zone"))

    keys = [f"raw/{n}/{name.split('/')[-1]}" for n, name in enumerate(contents, 1)]
    assert_same_rows(listing_df.drop("file_id"), zip(keys, map(len, contents.values())))
    for ingested in (
        ingest(spark, str(tmp_path / "zone"), str(tmp_path / "landed")),
        ingest_csv_folder(spark, str(tmp_path / "sent in"), str(tmp_path / "in place")),
    ):
        assert_same_rows(
            ingested.rows.select("file_id", "name"), enumerate(valid_files, 1)
        )
        quarantine_df = ingested.quarantine.select("file_id", "reason")
        assert_same_rows(quarantine_df, [(7, "no_header"), (8, "columns_missing")])


def test_file_contents_are_scanned_once(spark, odd_data, tmp_path):
    assert (
        get_physical_plan(intake.split_into_lines(raw_files(spark, odd_data))).count(
            "ReadSchema"
        )
        == 1
    )

    land(spark, table_location(odd_data, "raw_files"), str(tmp_path))
    plan = get_physical_plan(
        intake.split_into_lines(RawZone(spark, str(tmp_path)).files())
    )
    assert "LessThanOrEqual(size_bytes," in plan and "GreaterThan(size_bytes," in plan


@pytest.mark.parametrize("job", [land, ingest, ingest_csv_folder, clean_files])
def test_missing_input_raises_with_path_and_writes_nothing(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="not found at .*nowhere"):
        job(spark, str(tmp_path / "nowhere"), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_clean_files_matches_hand_computed_results(spark, submissions, tmp_path):
    raw_zone = str(tmp_path / "zone")
    cleaned_zone = str(tmp_path / "cleaned")
    land(spark, str(submissions), raw_zone)

    cleaned_df = clean_files(spark, raw_zone, cleaned_zone)

    columns = "record_id name pic50 logp hba lipinski_violations potency_class mw_outlier".split()
    assert_same_rows(
        cleaned_df.select(columns),
        [
            ("MOL_0001", "alpha", 8.5, 2.0, 6.0, 0, "High", 0),
            ("MOL_0002", "gamma", 7.25, 3.0, 7.0, 0, "Moderate", 0),
            ("MOL_0003", "delta", 7.5, 3.5, 6.5, 0, "Moderate", 0),
            ("MOL_0004", 'eps, "5"', 6.5, 4.0, 11.0, 2, "Low", 1),
            ("MOL_0005", "zeta", 7.0, 6.0, 2.0, 2, "Low", 0),
        ],
    )
    log = {step: n for step, n, _ in collect_tuples(read_log(spark, cleaned_zone)) if n}
    assert log == {
        "raw_rows": 8,
        "duplicates_removed": 2,
        "blank_smiles_dropped": 1,
        "cleaned_rows": 5,
        "outliers_flagged": 3,
        "filled_pic50": 1,
        "filled_logp": 1,
        "filled_hba": 1,
    }
    report = {
        row[:2]: row[2]
        for row in collect_tuples(read_quality_report(spark, cleaned_zone))
    }
    assert len(report) == 52
    assert (report["mw", "75%"], report["totals", "lipinski_compliant"]) == (460, 3)


def test_quarantine_records_error_location_and_reason(spark, submissions, tmp_path):
    assert_same_rows(
        ingest_csv_folder(spark, str(submissions), str(tmp_path / "output")).quarantine,
        [
            (1, 4, "pic50", "bad_number", ">10"),
            (1, 6, "line", "too_many_cells", "too,many,7,2,-3,400,80,6,1,K1,cells"),
            (2, 6, "line", "broken_quoting", 'K2,"cut'),
            (3, 1, "file", "columns_missing", "name;smiles"),
        ],
    )


def test_large_files_are_split_across_tasks_preserving_line_numbers(spark, tmp_path):
    line_numbers = [n for n in range(2, 30_000) if n % 1000]
    cells = "CCCCCCCC,7,2,-3,400,80,5,2,K1"
    lines = [f"line {n},{cells}" if n % 1000 else "" for n in range(2, 30_000)]
    content = "\r\n".join(["\ufeff" + HEADER, *lines])
    (tmp_path / "large.csv").write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files_df = make_df(session, RAW_FILES, [submitted_file(1, content)])
    land(session, str(tmp_path / "large.csv"), str(tmp_path / "zone"))

    for ingested in (
        ingest_csv_folder(
            session, str(tmp_path / "large.csv"), str(tmp_path / "in place")
        ),
        ingest_lines(intake.split_into_lines(files_df), str(tmp_path / "from a table")),
        ingest(session, str(tmp_path / "zone"), str(tmp_path / "from the zone")),
    ):
        assert len(ingested.rows.inputFiles()) > 4
        actual_df = ingested.rows.select("line_no", "name", "target")
        assert sorted(collect_tuples(actual_df)) == [
            (n, f"line {n}", "K1") for n in line_numbers
        ]


def test_export_writes_standard_csv(spark, tmp_path):
    names = [
        *EDGE_CASE_TEXTS,
        "nul\x00inside",
        "\x00",
        '""',
        '\\"',
        " ",
        "\n",
        "\r",
        "ends in return\r",
    ]
    records = [record(number, name=name) for number, name in enumerate(names)]
    registry_df = make_df(spark, COMPOUND_REGISTRY, records)

    export_csv(registry_df, str(tmp_path))
    exported_df = export_csv(registry_df.repartition(3), str(tmp_path))

    csv_rows = []
    for path in (tmp_path / "registry_csv").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == COMPOUND_REGISTRY.names
        csv_rows += rows
    assert [row[1] for row in sorted(csv_rows)] == names
    expected = [None if name in ("", "NA", "nan") else name for name in names]
    assert [row.name for row in exported_df.orderBy("record_id").collect()] == expected
