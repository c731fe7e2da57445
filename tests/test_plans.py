"""Physical-plan checks: column pruning at the scan, no Python evaluation or
Cartesian products, ordered limits and per-group limits where expected, and a
broadcast side input for the stop list."""

import re

import pytest

from batchlens.operators import flights, flows, graph, text
from batchlens.sources.tables import TableFolder

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return TableFolder(spark, f"{data_root}/sf0.001")


def test_scans_read_only_needed_columns(tables):
    p = plan(flights.airport_traffic(tables.flights(), "total"))
    assert "ReadSchema: struct<ocode:string,dcode:string>" in p


def test_domain_filter_is_pushed_to_scan(tables):
    p = plan(flows.domain_clients(tables.flows(), "search.example.it"))
    assert "PushedFilters: [IsNotNull(fqdn), EqualTo(fqdn,search.example.it)]" in p


def test_top_k_uses_ordered_limit(tables):
    assert "TakeOrderedAndProject" in plan(flights.top_airports(tables.flights(), "total"))
    assert "TakeOrderedAndProject" in plan(flows.top_clients(tables.flows(), 100))


def test_top_k_per_group_limits_before_shuffle(tables):
    p = plan(flows.top_clients_per_server(tables.flows(), 3))
    assert p.count("WindowGroupLimit") == 2


def test_stop_list_is_broadcast(tables):
    p = plan(text.word_count_excluding(tables.corpus(), tables.stop_list()))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_single_pass_reports(tables):
    p = plan(flights.airport_sides(tables.flights()))
    assert p.count("Exchange") == 1 and p.count("FileScan") == 1
    p = plan(flights.delay_rates_stacked(tables.flights(), ["hour", "day", "dow", "month", "year"]))
    assert p.count("Exchange") == 1 and "Expand" in p


@pytest.mark.parametrize("build", [
    lambda t: text.cooccurrence_pairs(t.corpus()),
    lambda t: text.relative_frequencies(t.corpus()),
    lambda t: text.word_count(t.corpus(), "normalized"),
    lambda t: graph.mutual_follows(t.edges()),
    lambda t: flows.connection_cube(t.flows()),
    lambda t: flights.carrier_monthly_share(t.flights()),
])
def test_no_python_or_cartesian(tables, build):
    p = plan(build(tables))
    assert not [b for b in BANNED if b in p]


def test_pairs_expansion_is_spread(tables):
    p = plan(text.cooccurrence_pairs(tables.corpus()))
    assert "RoundRobinPartitioning" in p


@pytest.mark.parametrize("build", [
    lambda t: text.word_count(t.corpus(), "nonword"),
    lambda t: text.cooccurrence_pairs(t.corpus()),
])
def test_no_filter_re_evaluates_the_tokenizer(tables, build):
    filters = [line for line in plan(build(tables)).split("\n") if re.search(r"\bFilter\b", line)]
    extra = [f for f in filters if "regexp_extract_all" in f and "array_distinct" not in f]
    assert extra == []


def test_word_totals_shuffle_only_words(tables):
    p = plan(text.cooccurrence_marginals(tables.corpus()))
    assert p.count("Exchange") == 1 and "RoundRobinPartitioning" not in p
