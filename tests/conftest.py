"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import re

import pytest

from playmart.session import build_session
from playmart.warehouse.database import Warehouse
from tests.messy import write_messy_folder
from tests.support import get_sample_folder, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose any dependence on the session time zone."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
            "spark.sql.warehouse.dir": str(tmp_path_factory.getbasetemp() / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable the broadcast threshold so that every table is treated as too large to broadcast."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def scalable_plans(spark, monkeypatch):
    """Fail the test if an executed plan has a cross join, a row-at-a-time Python UDF or a single-partition window."""
    unscalable_pattern = re.compile(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n(.*(Sort|Limit) .*\n)*.*Exchange SinglePartition"
    )
    df_class = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args):
            assert not unscalable_pattern.search(
                df._jdf.queryExecution().executedPlan().toString()
            )
            return action(df, *args)

        return wrapper

    for name in ("collect", "toArrow", "checkpoint"):
        monkeypatch.setattr(df_class, name, with_plan_check(getattr(df_class, name)))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_check(df_class.write.fget))
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Return a list that captures each DataFrame written during the test."""
    df_class, written_dfs = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_write))
    return written_dfs


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_messy_folder(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request):
    """Parametrize over sample data, edge-case data with broadcast joins disabled, and an empty dataset."""
    if request.param == "sample":
        return get_sample_folder("sf0.01")
    if request.param == "messy":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_folder")
