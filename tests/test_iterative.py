"""Test connected components and the redial Markov chain against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from dialscope.operators.components import connected_components
from dialscope.operators.duplicates import get_latest_versions
from dialscope.operators.number_links import cluster_linked_numbers
from dialscope.operators.redial_chain import compute_eventual_answer_probability
from dialscope.operators.treatment import enrich
from dialscope.scratch import Workspace
from tests.builders import (
    make_call,
    make_edge_case_calls,
    table,
    collect_tuples,
    make_typed_df,
)
from tests.comparison import assert_same_rows


def find_connected_components(linked_sets) -> set[frozenset]:
    components = set()
    for nodes in linked_sets:
        overlapping = {
            component for component in components if not component.isdisjoint(nodes)
        }
        components = (components - overlapping) | {frozenset(nodes).union(*overlapping)}
    return components


@pytest.mark.parametrize(
    "calls",
    [make_edge_case_calls(seed=5, count=300), [make_call()], []],
    ids=["odd", "no links", "no calls"],
)
def test_number_clusters_match_reference(spark, calls):
    numbers_by_call = defaultdict(set)
    for position, record in enumerate(calls):
        if "dialednum" in record:
            numbers_by_call[record.get("callid", f"alone {position}")].add(
                record["dialednum"]
            )
    clusters = find_connected_components(numbers_by_call.values())
    expected = [
        (number, min(cluster), len(cluster))
        for cluster in clusters
        for number in cluster
    ]
    assert_same_rows(
        collect_tuples(cluster_linked_numbers(make_typed_df(spark, calls))), expected
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_connected_components_merges_path_and_star_graphs_across_tasks(spark):
    edges = [
        *pairwise(f"chain{n}" for n in range(600)),
        *(("hub", f"spoke{n}") for n in range(300)),
        ("x", "y"),
    ]
    random.Random(0).shuffle(edges)
    with Workspace(spark, "test") as workspace:
        members = collect_tuples(
            connected_components(
                table(spark, "a string, b string", edges), workspace, chunk_links=10
            )
        )
    members_by_root = defaultdict(set)
    for member, root in members:
        members_by_root[root].add(member)
    assert set(map(frozenset, members_by_root.values())) == find_connected_components(
        edges
    )


def compute_reference_markov_stats(spark, calls) -> list[tuple]:
    attempts = sorted(
        enrich(get_latest_versions(make_typed_df(spark, calls))).collect(),
        key=lambda row: (row.callid, row.seqnum),
    )
    transitions = defaultdict(Counter)

    def get_state(row):
        return (
            "answered"
            if row.atendida
            else (row.resourcegroupdesc, row.disposition_desc)
        )

    for attempt, next_attempt in pairwise([*attempts, None]):
        if not attempt.atendida:
            transitions[get_state(attempt)][
                (
                    get_state(next_attempt)
                    if next_attempt and next_attempt.callid == attempt.callid
                    else "given up"
                )
            ] += 1

    probability = defaultdict(float, answered=1.0)
    redials = defaultdict(float, {"given up": -1.0})
    for _ in range(500):
        for source, targets in transitions.items():
            probability[source] = (
                sum(n * probability[target] for target, n in targets.items())
                / targets.total()
            )
            redials[source] = (
                sum(n * (1 + redials[target]) for target, n in targets.items())
                / targets.total()
            )
    return [
        (
            *source,
            targets.total(),
            targets["answered"] / targets.total(),
            probability[source],
            redials[source],
        )
        for source, targets in transitions.items()
    ]


@pytest.mark.parametrize(
    "calls",
    [make_edge_case_calls(seed=6, count=600), [make_call()], []],
    ids=["odd", "no redial", "no calls"],
)
def test_markov_chain_matches_reference(spark, calls):
    assert_same_rows(
        collect_tuples(
            compute_eventual_answer_probability(make_typed_df(spark, calls))
        ),
        compute_reference_markov_stats(spark, calls),
    )


def test_markov_chain_handles_rare_long_history(spark):
    histories = [
        ["BUSY", "BUSY", "FAX", "SALE"],
        ["FAX"],
        *[["BUSY", "SALE"], ["BUSY"]] * 100,
    ]
    calls = [
        make_call(
            ring=1 if outcome == "SALE" else None,
            callid=callid,
            seqnum=2 * position,
            disposition_desc=outcome,
        )
        for callid, history in enumerate(histories)
        for position, outcome in enumerate(history)
    ]
    stats_df = compute_eventual_answer_probability(make_typed_df(spark, calls))
    assert_same_rows(
        collect_tuples(stats_df), compute_reference_markov_stats(spark, calls)
    )


@pytest.mark.parametrize(
    ("outcomes", "first_redials"),
    [
        (["BUSY"] * 200, 199),
        (["BUSY", "FAX"] * 100, 199),
        ([f"{n:04}" for n in range(5000)], 4999),
    ],
    ids=["one state", "a cycle of two", "5000 states"],
)
def test_long_chains_converge_in_few_iterations(
    spark, monkeypatch, outcomes, first_redials
):
    writes, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda workspace, df: writes.append(1) or original_store(workspace, df),
    )
    calls = [
        make_call(seqnum=seqnum, disposition_desc=outcome)
        for seqnum, outcome in enumerate(outcomes)
    ]
    stats = (
        compute_eventual_answer_probability(make_typed_df(spark, calls))
        .orderBy("disposition_desc")
        .collect()
    )
    assert len(stats) == len(set(outcomes))
    assert (stats[0].eventual_chance, stats[0].expected_redials) == pytest.approx(
        (0, first_redials)
    )
    assert len(writes) <= 15
