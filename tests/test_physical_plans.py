"""Physical plan tests: scan and shuffle counts, predicate pushdown and column pruning."""

import re

import pytest

from tallyweir import schemas
from tallyweir.operators.logs import repartition_log
from tallyweir.plans import reports, tallies
from tallyweir.plans.inputs import table_path
from tallyweir.session import get_shuffle_partitions
from tallyweir.sources.files import read_files


@pytest.fixture
def executed_plan(capsys):
    """Provide a function that runs a query and returns its final plan, without reused subtrees."""

    def get_final_plan(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out.rpartition("\n+- == Initial Plan ==")[0]

    return get_final_plan


def copied_log(spark, data_dir):
    return repartition_log(
        read_files(spark, table_path(data_dir), schemas.INPUT_LOG), 32
    )


@pytest.mark.parametrize(
    "plan",
    [
        tallies.tally_trailing_hour,
        tallies.tally_rule_sets,
        reports.client_running_totals,
        reports.client_rate_baseline,
        reports.client_sessions,
        copied_log,
    ],
)
def test_log_is_scanned_once(spark, small_data, executed_plan, plan):
    physical_plan = executed_plan(plan(spark, small_data))
    assert physical_plan.count("Scan parquet") == 1
    assert not re.search("Python|Cartesian|NestedLoop", physical_plan)


def test_counting_needs_one_shuffle(spark, small_data, executed_plan):
    assert (
        executed_plan(tallies.tally_tumbling(spark, small_data)).count("Exchange") == 1
    )


def test_overlapping_windows_use_all_shuffle_partitions_even_with_small_panes(
    spark, small_data
):
    num_partitions = tallies.tally_trailing_hour(
        spark, small_data
    ).rdd.getNumPartitions()
    assert num_partitions == get_shuffle_partitions(spark)


def test_counting_uses_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    tallies.tally_tumbling(spark, small_data).explain("formatted")
    scan_details = dict(
        re.findall("^(PushedFilters|ReadSchema): (.*)", capsys.readouterr().out, re.M)
    )
    assert "Not(EqualTo(client_name,None))" in scan_details["PushedFilters"]
    assert "GreaterThanOrEqual(payload.event_time" in scan_details["PushedFilters"]
    assert not any(
        column in scan_details["ReadSchema"] for column in schemas.LOG_COLUMNS
    )
