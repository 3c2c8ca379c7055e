"""Column groups and table schemas. All reads use an explicit schema instead of inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()

SCREENED_MEASURES = ("pic50", "logp", "logs", "mw")
CONTINUOUS_MEASURES = (*SCREENED_MEASURES, "tpsa")
COUNT_MEASURES = ("hba", "hbd")
MEASURES = (*CONTINUOUS_MEASURES, *COUNT_MEASURES)
FIELDS = ("name", "smiles", *MEASURES, "target")
RECORD_CONTENT_COLUMNS = ("name", "smiles", "target", *MEASURES, "data_quality")
OUTLIER_FLAGS = tuple(f"{measure}_outlier" for measure in SCREENED_MEASURES)


def layout(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


_MEASURE_TYPES = dict.fromkeys(CONTINUOUS_MEASURES, DOUBLE) | dict.fromkeys(
    COUNT_MEASURES, INT
)
_DERIVED_COLUMN_TYPES = {
    "lipinski_violations": INT,
    "lipinski_compliant": INT,
    "ligand_efficiency": DOUBLE,
    "solubility_class": TEXT,
    "potency_class": TEXT,
    **dict.fromkeys(OUTLIER_FLAGS, INT),
}
_RECORD_SCHEMA = layout(
    record_id=TEXT, name=TEXT, smiles=TEXT, target=TEXT, **_MEASURE_TYPES
)

TYPED_FIELDS = layout(name=TEXT, smiles=TEXT, **_MEASURE_TYPES, target=TEXT)
# hba and hbd stay doubles until the warehouse load: a raw value or median may be fractional.
PARSED_FIELDS = layout(
    name=TEXT, smiles=TEXT, **dict.fromkeys(MEASURES, DOUBLE), target=TEXT
)

RAW_COMPOUNDS = layout(
    layout(row_id=LONG, batch_id=LONG, received_at=TIMESTAMP, measured_at=TIMESTAMP),
    TYPED_FIELDS,
)
RAW_FILES = layout(file_id=LONG, file_name=TEXT, modified_at=TIMESTAMP, body=TEXT)
COMPOUND_REGISTRY = layout(_RECORD_SCHEMA, data_quality=TEXT, load_timestamp=TIMESTAMP)
COMPOUND_REVISIONS = layout(
    layout(revision_id=LONG, revised_at=TIMESTAMP), _RECORD_SCHEMA, data_quality=TEXT
)
KINASE_TARGETS = layout(symbol=TEXT, target_class=TEXT)
KINASE_PANEL = layout(result_id=LONG, name=TEXT, target=TEXT, pic50=DOUBLE)
LAB_READINGS = layout(
    reading_id=LONG,
    batch_id=LONG,
    name=TEXT,
    **dict.fromkeys(SCREENED_MEASURES, DOUBLE),
)

RAW_OBJECTS = layout(
    file_id=LONG,
    object_key=TEXT,
    size_bytes=LONG,
    file_name=TEXT,
    modified_at=TIMESTAMP,
    content=BinaryType(),
)
INGESTED_ROWS = layout(layout(file_id=LONG, line_no=LONG), PARSED_FIELDS)
INGEST_OUTCOMES = layout(
    INGESTED_ROWS, field=TEXT, reason=TEXT, raw_text=TEXT, outcome=TEXT
)
CLEANED_COMPOUNDS = layout(
    PARSED_FIELDS, **_DERIVED_COLUMN_TYPES, record_id=TEXT, data_quality=TEXT
)
CLEANING_LOG = layout(step=TEXT, n=LONG, fill_value=DOUBLE)
QUALITY_REPORT = layout(section=TEXT, item=TEXT, value=DOUBLE)
WAREHOUSE_COMPOUNDS = layout(
    _RECORD_SCHEMA, **_DERIVED_COLUMN_TYPES, data_quality=TEXT, load_timestamp=TIMESTAMP
)
LOAD_OUTCOMES = layout(
    WAREHOUSE_COMPOUNDS,
    cleaned_hba=DOUBLE,
    cleaned_hbd=DOUBLE,
    reason=TEXT,
    outcome=TEXT,
)
REGISTRY_RECORDS = layout(COMPOUND_REGISTRY, revision_id=LONG, revised_at=TIMESTAMP)
RECORD_HISTORY = layout(
    record_id=TEXT,
    version_no=LONG,
    revision_id=LONG,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BooleanType(),
    changed_fields=TEXT,
    **{name: COMPOUND_REGISTRY[name].dataType for name in RECORD_CONTENT_COLUMNS},
)
COMPOUND_SUMMARY = layout(
    target=TEXT,
    n_compounds=LONG,
    avg_pic50=DOUBLE,
    avg_logp=DOUBLE,
    avg_logs=DOUBLE,
    avg_mw=DOUBLE,
    n_lipinski_compliant=LONG,
    pct_lipinski=DOUBLE,
)
