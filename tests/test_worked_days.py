"""Check reports on three days of data for one oven against results calculated by hand from their definitions."""

from datetime import date, datetime

import pytest

from lineworks.functions.states import CHANGEOVER, MAINTENANCE, NO_ORDER
from lineworks.queries import all_queries
from lineworks.schema import FACT, MACHINES, PRODUCTS, TARGETS
from tests.comparison import assert_same_rows
from tests.samples import RUNNING, record, write_tables

FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)
NEXT_FRIDAY = date(2024, 3, 8)
TABLES = {
    FACT: [
        record("Oven ", "2024-03-01 13:00", 120, 1000, 900),
        record("Oven ", "2024-03-01 15:00", 20, 0, 0, MAINTENANCE),
        record("Oven", "2024-03-01 15:20", 10, 0, 0, MAINTENANCE),
        record("Oven", "2024-03-02 08:00", 60, 500, 400, product=" Ring"),
        record("Oven", "2024-03-02 09:00", 40, 0, 0, CHANGEOVER),
        record("Oven", "2024-03-02 10:00", 90, 50, 40, NO_ORDER),
        record("Oven", "2024-03-08 15:30", 60, 0, 0, MAINTENANCE),
    ],
    MACHINES: [("Oven ", "Baking")],
    PRODUCTS: [("Wafer", 400, 7, 30, 1)],
    TARGETS: [("Oven ", "Wafer", 600)],
}
# Record count, planned minutes, downtime minutes, total units and good units.
LOG_TOTALS = (7, 310.0, 130.0, 1550, 1340)

EXPECTED = {
    "output_by_category": [
        (RUNNING, 2, 180.0, 1500, 1300),
        (MAINTENANCE, 3, 90.0, 0, 0),
        (CHANGEOVER, 1, 40.0, 0, 0),
        (NO_ORDER, 1, 90.0, 50, 40),
    ],
    "padded_values": [
        (FACT, "machine", "Oven "),
        (FACT, "product", " Ring"),
        (MACHINES, "machine_name", "Oven "),
    ],
    "padding_status": [
        ("Oven ", "PADDED", "Wafer", "NORMAL"),
        ("Oven", "NORMAL", " Ring", "PADDED"),
    ],
    "oee_machine_day": [
        ("Oven", FRIDAY, 150.0, 120.0, 0.8, 1000 / 1200, 0.9, 0.6),
        ("Oven", SATURDAY, 100.0, 60.0, 0.6, None, 0.8, None),
        ("Oven", NEXT_FRIDAY, 60.0, 0.0, 0.0, None, None, None),
    ],
    # The target is ten wafers per planned minute. Rings have no target.
    "rolling_performance": [
        ("Oven", FRIDAY, 1000, 1500.0, 1000 / 1500, None),
        ("Oven", SATURDAY, 1550, 1900.0, 1550 / 1900, None),
        ("Oven", NEXT_FRIDAY, 550, 1000.0, 0.55, 1000 / 1500),
    ],
    "measure_rollup": [
        ("plant", None, None, None, *LOG_TOTALS),
        ("type", "Baking", None, None, *LOG_TOTALS),
        ("machine", "Baking", "Oven", None, *LOG_TOTALS),
        ("week", "Baking", "Oven", date(2024, 2, 26), 6, 250.0, 70.0, 1550, 1340),
        ("week", "Baking", "Oven", date(2024, 3, 4), 1, 60.0, 60.0, 0, 0),
    ],
    "time_loss_waterfall": [("Oven", 400.0, 90.0, 40.0, 90.0, 60.0, 20.0, 10.0, 90.0)],
    "shift_allocation": [
        ("Oven", datetime(2024, 3, 1, 6), 60.0, 60.0, 0.0, 500.0, 450.0),
        ("Oven", datetime(2024, 3, 1, 14), 90.0, 90.0, 30.0, 500.0, 450.0),
        ("Oven", datetime(2024, 3, 2, 6), 190.0, 100.0, 40.0, 550.0, 440.0),
        ("Oven", datetime(2024, 3, 8, 14), 60.0, 60.0, 60.0, 0.0, 0.0),
    ],
    # Friday's two contiguous maintenance records merge into one stop, which ends exactly a week before the next.
    "maintenance_reliability": [("Oven", 2, 45.0, 7 * 24 * 60.0, 180.0, 90.0)],
    "reject_control_chart": [
        ("Wafer", FRIDAY, 0.1, 0.15, 0.15 + 2.66 * 0.1, False),
        ("Wafer", SATURDAY, 0.2, 0.15, 0.15 + 2.66 * 0.1, False),
        ("Ring", SATURDAY, 0.2, 0.2, None, False),
    ],
    "packed_output": [
        ("Wafer", FRIDAY, 900, 2, 3, 1, 3),
        ("Wafer", SATURDAY, 40, 0, 1, 1, 3),
        ("Ring", SATURDAY, 400, None, None, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        all_queries()[name](spark, write_tables(tmp_path, **TABLES)), EXPECTED[name]
    )
