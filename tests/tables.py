"""Small input tables for the tests. All compounds, files and corrupt values are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaymill.sources.tables import INPUT_TABLES, table_location

INF, NAN = math.inf, math.nan
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)
HEADER = "name,smiles,pIC50,logP,logS,MW,TPSA,HBA,HBD,target"

_DEFAULT_VALUES = {
    "smiles": "CCO",
    "pic50": 7.5,
    "logp": 2.0,
    "logs": -3.0,
    "mw": 400.0,
    "tpsa": 80.0,
    "hba": 5,
    "hbd": 2,
    "target": "K1",
}


def raw_row(row_id: int, name: str | None, **overrides) -> dict:
    """Build a raw compound row from default values and ``overrides``."""
    metadata = {
        "row_id": row_id,
        "batch_id": 1,
        "received_at": BASE_TIMESTAMP,
        "measured_at": BASE_TIMESTAMP,
    }
    return metadata | {"name": name} | _DEFAULT_VALUES | overrides


def record(number: int, **overrides) -> dict:
    """Build a validated registry record from default values and ``overrides``."""
    identifiers = {"record_id": f"MOL_{number:04d}", "name": f"c{number}"}
    return (
        identifiers
        | _DEFAULT_VALUES
        | {"data_quality": "validated", "load_timestamp": BASE_TIMESTAMP}
        | overrides
    )


def revision(revision_id: int, number: int, day: int, **overrides) -> dict:
    """Build a revision of record ``number``, dated ``day`` days after ``BASE_TIMESTAMP``."""
    metadata = {
        "revision_id": revision_id,
        "revised_at": BASE_TIMESTAMP + timedelta(days=day),
    }
    return metadata | record(number, **overrides)


def submitted_file(file_id: int, body: str) -> dict:
    """Build a row of the ``raw_files`` table."""
    return {
        "file_id": file_id,
        "file_name": "lab.csv",
        "modified_at": BASE_TIMESTAMP,
        "body": body,
    }


def write_part(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write ``rows`` as one Parquet file of the input table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name])), path
    )


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write each input table as two part files. Tables not in ``rows_by_table`` are empty."""
    for name in INPUT_TABLES:
        for part in range(2):
            path = Path(table_location(str(folder), name), f"part-{part}.parquet")
            write_part(path, name, rows_by_table.get(name, [])[part::2])
    return str(folder)


def make_df(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def read_with_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas for brute-force checks."""
    return pd.read_parquet(table_location(data_dir, name))


def read_registry_with_pandas(data_dir: str) -> pd.DataFrame:
    """Read the registry, indexed and sorted by record id, with infinities replaced by NaN."""
    records = (
        read_with_pandas(data_dir, "compound_registry")
        .set_index("record_id")
        .sort_index()
    )
    return records.replace([INF, -INF], NAN)


def read_validated_with_pandas(data_dir: str) -> pd.DataFrame:
    """Return the validated records from :func:`read_registry_with_pandas`."""
    return read_registry_with_pandas(data_dir).query("data_quality == 'validated'")


EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "NA",
        "nan",
        "abc",
        "Abc",
        "Abc ",
        "é",
        "e\u0301",
        "a,b",
        'say "hi"',
        '"',
    ),
    *(
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "#hash",
        "\ufeffmark",
        "\tx",
    ),
    *("\U0001f9ea" * 100, "x" * 101),
]
_EDGE_CASE_SMILES = [
    *(
        None,
        "",
        "  ",
        "\t",
        "\x85",
        "\xa0",
        "\u3000",
        "\x1c\x1f",
        "\u200b",
        " CC ",
        "~",
    ),
    *("C" * 500, "C" * 501),
]
_TARGETS = [
    *["K1"] * 6,
    "K2",
    "K2",
    "K3",
    "k1",
    " K1",
    "K1/K2",
    "K1/K3/",
    "K9",
    "",
    None,
    "t" * 51,
]
_EDGE_CASE_MEASURES = {
    "pic50": (5.0, 9.5, [7.0, 8.0, 8.0, 8.000001]),
    "logp": (0.0, 6.0, [5.0, 5.01, -0.0]),
    "logs": (-7.0, -1.0, [-6.0, -4.0, -2.0]),
    "mw": (250.0, 600.0, [500.0, 500.01, 0.45, 4.5e8]),
    "tpsa": (20.0, 160.0, [1e-300]),
}
_EDGE_CASE_FILES = [
    "",
    "\ufeff",
    "\n" + HEADER,
    HEADER,
    HEADER.replace(",", ";") + "\na;CC;7;2;-3;400;80;5;2;K1\n",
    '"name,smiles\na,CC\n',
    HEADER + ",Lot No,lot_no,,\na,CC,7,2,-3,400,80,5,2,K1,1,2,,\n",
    HEADER.replace(",MW", "") + "\na,CC,7,2,-3,80,5,2,K1\n",
    f"﻿{HEADER.upper()}\r\nbom,CC,7,2,-3,400,80,5,2,K1\r\n\r\nlast,CC,8,2,-3,400,80,5,2,K2",
    'target," Ä b, (%)",HBD,HBA,TPSA,MW,logS,logP,pIC50,smiles,name\nK3,x,1,2,3,4,5,6,7,CN,flip',
    "\n".join(
        [
            HEADER,
            '"a,""b""","C\\C"," 7. ",.5,-4.1E+00,4.1e2,+80,6.5,2.5," K1"',
            'in"side,C"C,INF,-infinity,"NA",#N/A N/A,1.#IND,<NA>,"",None',
            'bad,CC,>10,"7,25",5d,0x10,1e,\u0665,\t7,K1',
            "spaced marker,CC, NA,nan ,NAN,1e999,1_0,1e12,-,K1",
            "short,CC,7",
            ",",
            " ",
            "long,CC,7,2,-3,400,80,5,2,K1,",
            '"cut off,CC,7',
            '"closed"early,CC,7,2,-3,400,80,5,2,K1',
            "blank first,\u3000,7,2,-3,400,80,5,2,K1",
            "blank first,CC,7,2,-3,400,80,5,2,K1",
            "lone\rreturn,CC,7,2,-3,0,80,5,2,K1",
            f"{'n' * 101},CC,7,2,-3,400,80,5,2,K1",
        ]
    ),
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables with nulls, boundary values, ties, duplicates, unusual text and sparse ids."""
    rng = random.Random(7)

    def maybe_choose(probability: float, edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def generate_fields() -> dict:
        measures = {
            name: maybe_choose(
                0.3,
                [None, NAN, INF, -INF, 0.0, -999.0, *edge_cases],
                round(rng.uniform(low, high), 1),
            )
            for name, (low, high, edge_cases) in _EDGE_CASE_MEASURES.items()
        }
        return measures | {
            "name": maybe_choose(
                0.4,
                [*EDGE_CASE_TEXTS, None, *["control"] * 9],
                f"c{rng.randrange(300)}",
            ),
            "smiles": maybe_choose(0.2, _EDGE_CASE_SMILES, "C" * rng.randrange(1, 300)),
            "hba": maybe_choose(0.3, [None, 10, 11, -999], rng.randrange(10)),
            "hbd": maybe_choose(0.3, [None, 5, 6], rng.randrange(5)),
            "target": rng.choice(_TARGETS),
        }

    def generate_timestamp() -> datetime:
        noon_or_midnight = BASE_TIMESTAMP + timedelta(hours=12 * rng.randrange(140))
        return noon_or_midnight + timedelta(microseconds=rng.randrange(-1, 2))

    def generate_quality() -> str | None:
        return maybe_choose(
            0.25, [None, "pending", "Validated", "validated ", "q" * 21], "validated"
        )

    row_ids = [-(2**63), *range(-70, 130), *range(1000, 9000, 61), 2**40, 2**63 - 1]
    raw_rows = []
    for row_id in rng.sample(row_ids, len(row_ids)):
        received_at = generate_timestamp()
        measured_at = maybe_choose(
            0.4, [None, received_at - timedelta(hours=48)], generate_timestamp()
        )
        metadata = {"batch_id": rng.randrange(-2, 5), "received_at": received_at}
        raw_rows.append(
            raw_row(row_id, **generate_fields(), **metadata, measured_at=measured_at)
        )

    registry = []
    for number in [*range(1, 240), 9_990]:
        values = generate_fields()
        required = {name: values[name] or "" for name in ("name", "smiles")}
        audit_fields = {
            "data_quality": generate_quality(),
            "load_timestamp": maybe_choose(0.1, [None], generate_timestamp()),
        }
        registry.append(record(number, **values | required, **audit_fields))
    for row, malformed_id in zip(
        registry, ["", "NA", "mol_0900", "MOL_99999x", "MOL_" + "9" * 19]
    ):
        row["record_id"] = malformed_id

    revisions = []
    for revision_id in range(-5, 150):
        number = maybe_choose(0.3, [7], rng.randrange(180, 280))
        row = revision(
            revision_id,
            number,
            rng.randrange(4),
            **generate_fields(),
            data_quality=generate_quality(),
        )
        row["record_id"] = maybe_choose(
            0.1, [None, "", "mol_0007", "MOL_0007-old"], row["record_id"]
        )
        revisions += [row] * maybe_choose(0.15, [2, 3], 1)

    files = [
        submitted_file(3 * i - 4, body) for i, body in enumerate(_EDGE_CASE_FILES * 2)
    ]
    target_classes = {
        "K1": "tyrosine",
        "K2": "tyrosine",
        "K3": "lipid",
        "K9": None,
        "K5": "unused",
    }
    panel = [{"result_id": n, **generate_fields()} for n in range(300)]
    panel += [
        {"result_id": -n, **generate_fields(), "name": f"C{n % 40} "}
        for n in range(1, 100)
    ]
    return {
        "kinase_panel": panel,
        "lab_readings": [
            {"reading_id": n, "batch_id": n % 4, **generate_fields()}
            for n in range(100)
        ],
        "raw_compounds": raw_rows,
        "raw_files": files[::-1],
        "compound_registry": registry,
        "compound_revisions": rng.sample(revisions, len(revisions)),
        "kinase_targets": [
            {"symbol": symbol, "target_class": target_classes[symbol]}
            for symbol in target_classes
        ],
    }


def build_degenerate_tables() -> dict[str, list[dict]]:
    """Build small single-target tables whose measures are all missing, mostly infinite or constant."""
    overrides = [
        {
            "pic50": pic50,
            "logp": logp,
            "logs": None,
            "tpsa": NAN,
            "hba": None,
            "target": None,
        }
        for pic50, logp in [
            (None, INF),
            (9.0, INF),
            (None, -INF),
            (None, None),
            (None, 1.0),
        ]
    ]
    lines = [
        f"c{n},CC,{row['pic50']},{row['logp']},,400" for n, row in enumerate(overrides)
    ]
    return {
        "raw_compounds": [
            raw_row(n, f"c{n + 2}", **row) for n, row in enumerate(overrides)
        ],
        "raw_files": [submitted_file(1, "\n".join([HEADER, *lines]))],
        "compound_registry": [record(n, **row) for n, row in enumerate(overrides)],
        "compound_revisions": [revision(1, 1, day=0, **overrides[0])],
    }
