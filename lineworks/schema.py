"""The star schema: a fact table of machine states and three manually maintained dimension tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FACT = "fact_oee"
MACHINES = "dim_machine"
PRODUCTS = "dim_product"
TARGETS = "dim_targetspeeds"
STAR_TABLES = (FACT, MACHINES, PRODUCTS, TARGETS)

CHANGES = "fact_changes"
EXPORT_LINES = "csv_lines"
DASHBOARD = "dashboard_figures"
ALL_TABLES = (*STAR_TABLES, CHANGES, EXPORT_LINES, DASHBOARD)

START = "startdatetime"
END = "enddatetime"
TOTAL = "totalbiscuitsmade"
GOOD = "goodmadebiscuits"
STATE = "oee_category"

MACHINE_PRODUCT_KEY = ["machine", "product"]
RECORD_KEY = ["machine", START, END]

_TEXT = StringType()
_COUNT = LongType()
_TIME = TimestampNTZType()

_FACT_TYPES = {
    "machine": _TEXT,
    START: _TIME,
    END: _TIME,
    "duration": DoubleType(),
    TOTAL: _COUNT,
    GOOD: _COUNT,
    STATE: _TEXT,
    "product": _TEXT,
}
FACT_COLUMNS = list(_FACT_TYPES)

_COLUMN_TYPES = {
    FACT: _FACT_TYPES,
    MACHINES: {"machine_name": _TEXT, "machine_type": _TEXT},
    PRODUCTS: {
        "product_name": _TEXT,
        # Units per pallet. Only the source sheet's typo distinguishes it from `biscuits_per_pallet` (cases per pallet).
        "bsicuits_per_pallet": _COUNT,
        "biscuits_per_pack": _COUNT,
        "biscuits_per_case": _COUNT,
        "biscuits_per_pallet": _COUNT,
    },
    TARGETS: {"machine": _TEXT, "product": _TEXT, "target_biscuits_per_hour": _COUNT},
    CHANGES: {
        "change_id": _COUNT,
        "received_at": _TIME,
        "change_kind": _TEXT,
        **_FACT_TYPES,
    },
    EXPORT_LINES: {
        "file_name": _TEXT,
        "line_no": _COUNT,
        "sheet": _TEXT,
        "line_text": _TEXT,
    },
    DASHBOARD: {
        "figure_id": _COUNT,
        "scope": _TEXT,
        "subject": _TEXT,
        "measure": _TEXT,
        "shown_value": DoubleType(),
        "decimals": IntegerType(),
    },
}


def get_table_schema(table: str) -> StructType:
    """Return the schema of `table`. All columns are nullable because invalid records are audited, not rejected."""
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in _COLUMN_TYPES[table].items()
        ]
    )
