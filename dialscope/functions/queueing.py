"""The Erlang C staffing model."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)


def erlang_staffing(
    load: Column, mean_talk_sec: Column, max_wait_sec: float, target: float
) -> Column:
    """Return a struct with the minimum `agents` that meet the service `target` and the resulting `service_level`.

    Agents are added one at a time with the Erlang B recurrence, which needs no factorial or power and
    so cannot overflow. The effect of the initial value becomes negligible well within ten standard
    deviations of the load, so the search covers only that range: O(sqrt(load)) steps.
    """
    if not 0 < target < 1:
        raise ValueError(f"The service target must lie between 0 and 1, not {target}")

    def build_state(agents: Column, p_block: Column, service_level: Column) -> Column:
        return struct(
            agents.alias("agents"),
            p_block.alias("blocking"),
            service_level.alias("service_level"),
        )

    def add_agent(state: Column, agents: Column) -> Column:
        p_block = load * state["blocking"] / (agents + load * state["blocking"])
        p_wait = agents * p_block / (agents - load * (1 - p_block))
        service_level = when(
            agents > load,
            1 - p_wait * exp((load - agents) * max_wait_sec / mean_talk_sec),
        )
        next_state = build_state(agents, p_block, service_level.otherwise(0.0))
        return when(state["service_level"] >= target, state).otherwise(next_state)

    search_radius = 10 * sqrt(load) + 20
    lower_bound = greatest(floor(load - search_radius), lit(0))
    candidates = sequence(lower_bound + 1, ceil(load + search_radius))
    return aggregate(
        candidates, build_state(lower_bound, lit(1.0), lit(0.0)), add_agent
    )
