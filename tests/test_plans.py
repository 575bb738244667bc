"""Plan checks: the shapes the library promises for large inputs.

Returns and rollups over stored daily bars cost one shuffle of the bars; the
dashboard and reporting jobs run no Python on executors.
"""

from __future__ import annotations

import re
import tempfile

import pytest

from closingbell.operators import returns as rt
from closingbell.operators import rollups as ru
from closingbell.plans import analytics, datasets, loading, upkeep

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas|PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"\bExchange\b(?! SinglePartition)", plan))


@pytest.fixture(scope="module")
def stored_bars(spark, small_dir):
    path = tempfile.mkdtemp(prefix="stored-bars-") + "/daily"
    datasets.bars(spark, small_dir).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("job", [rt.returns_history, rt.returns_slim, ru.weekly_bars, ru.monthly_bars,
                                 ru.monthly_volatility_carry_in])
def test_one_shuffle_of_the_bars(stored_bars, job):
    plan = physical_plan(job(stored_bars))
    assert exchanges(plan) == 1, plan


@pytest.mark.parametrize("job", [
    loading.load_daily_bars, analytics.returns_history, analytics.market_breadth, analytics.heatmap,
    analytics.distribution_candles, analytics.top_movers, analytics.highlights, analytics.ticker_tape,
    analytics.monthly_performance, upkeep.ingest_report, loading.enrich_securities,
])
def test_no_python_on_executors(spark, small_dir, job):
    assert not PYTHON_NODES.search(physical_plan(job(spark, small_dir)))


def test_store_range_reads_prune_partitions(spark, small_dir):
    import datetime

    from closingbell.plans import pipeline as pp
    from closingbell.session import scratch_path
    from closingbell.sources.store import DAILY, TableStore

    store = TableStore(spark, scratch_path(spark, "pruning"))
    pp.load_lines(store, datasets.lines(spark, small_dir), "all", datetime.datetime(2020, 1, 1))
    plan = physical_plan(store.read_range(DAILY.name, "trading_date",
                                          datetime.date(2025, 1, 1), datetime.date(2025, 2, 28)))
    assert re.search(r"PartitionFilters: \[[^\]]*part_month", plan), plan
