"""Cells: calls counted and summed by some keys.

A cell holds only parts that add up, so cells can be merged or rolled up to fewer keys without going
back to the calls, and one scan can feed many reports. Rates and means are derived last, from summed
parts. The sums are taken on each input partition before the shuffle, so a hot key costs nothing extra.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# The parts, as aggregates over treated calls. A count of nothing is 0, a sum of nothing is null.
COUNT_EXPRS = {
    "total_chamadas": "count(*)",
    "atendidas": "count_if(atendida = 1)",
    "sla_15_total": "count_if(sla_15s = 1)",
    "sla_30_total": "count_if(sla_30s = 1)",
    "qtd_ring": "count(ring_time_sec)",
    "qtd_talk": "count(talk_time_sec)",
    "qtd_duracao": "count(call_duration_sec)",
    "qtd_wrap": "count(wrap_time_sec)",
    "callid_nulo": "count_if(callid IS NULL)",
    "callstartdt_nulo": "count_if(callstartdt IS NULL)",
}
SUM_EXPRS = {
    "ring_total": "sum(ring_time_sec)",
    "talk_total": "sum(talk_time_sec)",
    "duracao_total": "sum(call_duration_sec)",
    "wrap_total": "sum(wrap_time_sec)",
}

# The measures, as expressions over the parts. Service levels are shares of the answered calls.
METRIC_EXPRS = {
    "nao_atendidas": "total_chamadas - atendidas",
    "taxa_atendimento": "try_divide(atendidas, total_chamadas)",
    "sla_15_rate": "try_divide(sla_15_total, atendidas)",
    "sla_30_rate": "try_divide(sla_30_total, atendidas)",
    "ring_medio": "try_divide(ring_total, qtd_ring)",
    "talk_medio": "try_divide(talk_total, qtd_talk)",
    "duracao_media": "try_divide(duracao_total, qtd_duracao)",
    "wrap_medio": "try_divide(wrap_total, qtd_wrap)",
    "wrap_time_nulo": "total_chamadas - qtd_wrap",
}


def aggregate_calls(calls: DataFrame, *keys: str | Column) -> DataFrame:
    """One cell per combination of `keys` among treated calls. Parts that go unused are never computed."""
    return calls.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in (COUNT_EXPRS | SUM_EXPRS).items())
    )


def sum_additive_columns(cells: DataFrame) -> list[Column]:
    """The aggregates that add up whichever parts `cells` holds."""
    counts = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in cells.columns
        if name in COUNT_EXPRS
    ]
    sums = [f"sum({name}) AS {name}" for name in cells.columns if name in SUM_EXPRS]
    return [expr(sql) for sql in counts + sums]


def roll_up(cells: DataFrame, *keys: str) -> DataFrame:
    """Merge cells down to `keys`; without keys, to exactly one row."""
    return cells.groupBy(*keys).agg(*sum_additive_columns(cells))


def metric_column(name: str) -> Column:
    """One of `MEASURES`, under its name."""
    return expr(f"{METRIC_EXPRS[name]} AS {name}")
