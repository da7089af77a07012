"""Table maintenance: inserts, upserts, updates and schema additions."""

import datetime
from finguard.schemas import BANK_TRANSACTIONS
from finguard.sources.tables import add_missing_columns, insert_if_absent, update_from, upsert
from tests.helpers import rows_of


def test_insert_if_absent_keeps_existing_rows(spark):
    existing = spark.createDataFrame([("B1", "Old Town")], "branch_id string, branch_name string")
    new = spark.createDataFrame([("B1", "New Name"), ("B2", "Harbour"), ("B2", "Harbour")],
                                "branch_id string, branch_name string")
    got = rows_of(insert_if_absent(existing, new, ["branch_id"]), "branch_id", "branch_name")
    assert got == [("B1", "Old Town"), ("B2", "Harbour")]


def test_upsert_overwrites_with_null_and_keeps_created_at(spark):
    t0 = datetime.datetime(2024, 1, 1)
    existing = spark.createDataFrame(
        [("E1", "B1", "Analyst", t0), ("E2", "B2", "Lead", t0)],
        "employee_id string, branch_id string, role_name string, created_at timestamp_ntz",
    )
    new = spark.createDataFrame(
        [("E1", None, "Senior Analyst", datetime.datetime(2025, 1, 1)), ("E3", "B3", "Intern", None)],
        "employee_id string, branch_id string, role_name string, created_at timestamp_ntz",
    )
    got = rows_of(upsert(existing, new, ["employee_id"]), "employee_id", "branch_id", "role_name", "created_at")
    assert got == [("E1", None, "Senior Analyst", t0), ("E2", "B2", "Lead", t0), ("E3", "B3", "Intern", None)]


def test_update_from_sets_matching_rows_only(spark):
    target = spark.createDataFrame([("I1", None, "x"), ("I2", "E1", "y")],
                                   "investigation_id string, investigator_id string, notes string")
    changes = spark.createDataFrame([("I1", "E7"), ("I9", "E8")], "investigation_id string, investigator_id string")
    got = rows_of(update_from(target, changes, ["investigation_id"], ["investigator_id"]),
                  "investigation_id", "investigator_id", "notes")
    assert got == [("I1", "E7", "x"), ("I2", "E1", "y")]


def test_missing_label_columns_get_defaults(spark):
    old = spark.createDataFrame([("T1",)], "transaction_id string")
    got = add_missing_columns(old, BANK_TRANSACTIONS)
    row = got.first()
    assert got.columns[: 1] == ["transaction_id"] and set(got.columns) == set(BANK_TRANSACTIONS.fieldNames())
    assert row["suspicious_flag"] is False and row["scenario_type"] is None
