"""Maintained tables after interrupted writes, and streams whose first batch has no keys."""

import os

import pytest

from finguard.plans.common import maintained_table
from finguard.streaming.rules import DormancyBatchWriter, SharedDeviceBatchWriter
from tests.helpers import table, txn


def test_unfinished_first_copy_is_copied_again(spark, scratch):
    seed = spark.createDataFrame([(1,), (2,)], "id long")
    os.makedirs(f"{scratch}/t/_temporary/0")
    assert maintained_table(spark, f"{scratch}/t", seed).count() == 2
    assert maintained_table(spark, f"{scratch}/t", seed).count() == 2


def test_unmarked_data_files_stop_the_job(spark, scratch):
    seed = spark.createDataFrame([(1,)], "id long")
    seed.write.parquet(f"{scratch}/t")
    os.remove(f"{scratch}/t/_SUCCESS")
    before = sorted(os.listdir(f"{scratch}/t"))
    with pytest.raises(RuntimeError, match="unfinished"):
        maintained_table(spark, f"{scratch}/t", seed)
    assert sorted(os.listdir(f"{scratch}/t")) == before


def test_first_batch_without_keys(spark, scratch):
    empty = table(spark, "bank_transactions", [txn("T1", account_id=None, device_id=None)])
    keyed = table(spark, "bank_transactions", [txn(f"T{i}", customer_id=f"C{i}", device_id="D1") for i in range(2, 5)])
    dormant = DormancyBatchWriter(f"{scratch}/activity", f"{scratch}/dormant")
    shared = SharedDeviceBatchWriter(f"{scratch}/history", f"{scratch}/shared")
    for number, batch in enumerate((empty, keyed)):
        dormant(batch, number)
        shared(batch, number)
    assert spark.read.parquet(f"{scratch}/shared").count() == 3
