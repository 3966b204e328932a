"""Physical plans: pruning and pushdown reach the scan, no Python runs per row."""

import os

from threadpulse import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df):
    return df._jdf.queryExecution().toString()


def test_report_period_reaches_the_log_scan(spark, data_root):
    df = jobs.calendar_join_stats(spark, os.path.join(data_root, "sf0.01"))
    plan = _explain(df)
    assert "PushedFilters: [GreaterThanOrEqual(event_time" in plan
    assert "LessThan(event_time" in plan
    assert "ReadSchema: struct<action:int,user_id:bigint,event_time:timestamp,success:boolean>" in plan


QUERIES = ["daily_stats", "daily_report", "calendar_join_stats", "running_topic_total",
           "classify_events", "quarantine_bad_lines", "check_foreign_keys", "top_topics_by_messages"]


def test_no_python_udf_in_any_plan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in QUERIES:
        plan = _plan(getattr(jobs, name)(spark, tables))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert marker not in plan, (name, marker)


def _children(node):
    seq = node.children()
    kids = [seq.apply(i) for i in range(seq.size())]
    name = node.nodeName()
    if name.endswith("QueryStage") or name.startswith("ReusedExchange"):
        inner = node.plan() if hasattr(node, "plan") else None
        if inner is not None:
            kids.append(inner)
    return kids


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def _reaches_rows_without_aggregate(node):
    """True when a path from ``node`` reaches a file scan without passing an aggregate."""
    name = node.nodeName()
    if "Aggregate" in name or name in ("Window", "Expand", "LocalTableScan", "Range", "RDDScan"):
        return False
    if "Scan" in name and "parquet" in node.toString().lower():
        return True
    return any(_reaches_rows_without_aggregate(c) for c in _children(node))


def test_raw_log_rows_never_go_to_a_single_partition(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("daily_stats", "daily_report", "running_topic_total", "calendar_join_stats",
                 "topic_growth_snapshot"):
        df = getattr(jobs, name)(spark, tables)
        df.collect()
        final = df._jdf.queryExecution().executedPlan()
        if final.nodeName() == "AdaptiveSparkPlan":
            final = final.executedPlan()
        single = [n for n in _walk(final)
                  if n.nodeName() == "Exchange" and "SinglePartition" in n.toString()]
        for exchange in single:
            assert not any(_reaches_rows_without_aggregate(c) for c in _children(exchange)), \
                (name, exchange.toString())


def test_integrity_checks_shuffle_each_key_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert "hashpartitioning" not in _plan(jobs.check_not_null(spark, tables))
    assert _plan(jobs.check_unique(spark, tables)).count("hashpartitioning") == 4
