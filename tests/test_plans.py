"""The physical plans have the shape the library relies on at scale."""

import pytest

from fanforge.plans import loads, models, reads, scoring


def _formatted(df) -> str:
    mode = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_rates_are_broadcast(spark, sf001):
    plan = _formatted(scoring.customer_fan_scores(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_ranking_is_top_k_not_a_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in _formatted(scoring.top_countries(spark, sf001))
    assert "TakeOrderedAndProject" in _formatted(reads.search_orders(spark, sf001))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _formatted(reads.search_orders(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(customer_id,user-17)" in plan
    classify = _formatted(loads.classify_orders(spark, sf001))
    assert "channel" not in classify.split("ReadSchema:")[1].split("\n")[0]


def test_score_aggregates_before_the_join(spark, sf001):
    plan = _formatted(scoring.customer_fan_scores(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_per_customer_top_k_is_limited_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _formatted(reads.recent_activities(spark, sf001))


@pytest.mark.parametrize("fn", [
    scoring.customer_fan_scores, scoring.fanbase_by_country, reads.customer_profiles, loads.classify_orders,
    loads.order_rejects, loads.load_order_feed, loads.load_customer_pages,
    loads.customer_quality_report, models.customer_identity_clusters,
], ids=lambda f: f.__name__)
def test_no_python_in_the_plan(spark, sf001, fn):
    plan = _formatted(fn(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize("fn", [loads.extract_xml_orders, loads.xml_document_report], ids=lambda f: f.__name__)
def test_documents_are_parsed_once(spark, sf001, fn):
    """Only an event parser reads XML documents to their end, so it runs in Python: once, in Arrow batches."""
    plan = _formatted(fn(spark, sf001)).split("\n\n")[0]
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
