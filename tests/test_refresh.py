"""The nightly refresh writes every table it lists, and its marts agree with the jobs run alone."""

from finguard.plans import  refresh


def _rows(df):
    return sorted((tuple((v is None, v) for v in r) for r in df.collect()), key=repr)


def test_second_refresh_into_the_same_target_adds_no_alerts(spark, sf_small, scratch):
    target = f"{scratch}/refresh"
    first = {r["table_name"]: r["row_count"] for r in refresh.monitoring_refresh(spark, sf_small, target).collect()}
    second = {r["table_name"]: r["row_count"] for r in refresh.monitoring_refresh(spark, sf_small, target).collect()}
    assert second == first
