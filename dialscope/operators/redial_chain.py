"""Model redialling as an absorbing Markov chain that ends when a call is answered or no longer retried.

Each transient state is the (group, outcome) of an unanswered attempt. With transition matrix Q, both the answer
probability and the expected redial count solve x = b + Qx, where b is the contribution of a single step.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from dialscope.operators.redials import pair_with_next_attempt
from dialscope.schema import GROUP_COLUMN, OUTCOME_COLUMN
from dialscope.scratch import Workspace, checkpoint

# Probabilities below this are lost to floating-point rounding in a sum near 1.
_EPSILON = 1e-16

_TERM_COLUMNS = ("share", "chance", "redials")


def _eliminate_self_loops(terms: DataFrame) -> DataFrame:
    """Combine like terms in each `origin`'s equation, then remove its self-loop by rescaling the other terms.

    Each row holds either the coefficient (`share`) of a `state` or, if that is null, the constants `chance` and `redials`.
    """
    summed = terms.groupBy("origin", "state").agg(
        *(F.sum(name).alias(name) for name in _TERM_COLUMNS)
    )
    exit_probability = 1 - F.sum(expr("if(state = origin, share, 0)")).over(
        Window.partitionBy("origin")
    )
    rescaled = summed.withColumns(
        {name: col(name) / exit_probability for name in _TERM_COLUMNS}
    )
    return rescaled.filter(f"state IS NULL OR (state <> origin AND share > {_EPSILON})")


def _substitute_equations(equations: DataFrame) -> DataFrame:
    """Replace every state on a right-hand side with its own equation and return the resulting terms."""
    references = equations.filter("state IS NOT NULL").selectExpr(
        "origin AS user", "state AS origin", "share AS weight"
    )
    # The join inputs are small but the output is large, so repartition explicitly instead of relying on input size.
    num_partitions = equations.sparkSession.sparkContext.defaultParallelism
    references, definitions = (
        df.repartition(num_partitions, "origin") for df in (references, equations)
    )
    weighted = references.join(definitions.hint("merge"), "origin").selectExpr(
        "user AS origin",
        "state",
        *(f"weight * {name} AS {name}" for name in _TERM_COLUMNS),
    )
    return weighted.filter(f"state IS NULL OR share > {_EPSILON}").unionByName(
        equations.filter("state IS NULL")
    )


def _solve_equations(terms: DataFrame) -> DataFrame:
    """Solve for each state's `chance` and `redials`, doubling the steps covered per pass until only constants remain."""
    with Workspace(terms.sparkSession, "redial-chain") as workspace:
        equations = workspace.store(_eliminate_self_loops(terms))
        while not equations.filter("state IS NOT NULL").isEmpty():
            equations = workspace.store(
                _eliminate_self_loops(_substitute_equations(equations))
            )
        return checkpoint(equations.selectExpr("origin AS state", "chance", "redials"))


def compute_eventual_answer_probability(calls: DataFrame) -> DataFrame:
    """Compute the eventual answer probability and expected redials per group and outcome of an unanswered attempt.

    The typed calls are aggregated into state transition counts. Every call has a last attempt, so the
    chain is absorbing and the equations have a unique solution.
    """
    unanswered = pair_with_next_attempt(
        calls, GROUP_COLUMN, OUTCOME_COLUMN, "answerdt"
    ).filter(isnull("answerdt"))
    is_next_unanswered = isnotnull("next") & isnull("next.answerdt")
    transitions = checkpoint(
        unanswered.groupBy(
            struct(GROUP_COLUMN, OUTCOME_COLUMN).alias("labels"),
            when(is_next_unanswered, col("next").dropFields("answerdt")).alias(
                "next_labels"
            ),
        ).agg(
            count("*").alias("moves"),
            count("next").alias("redialled"),
            count("next.answerdt").alias("won"),
        )
    )
    states = checkpoint(
        transitions.groupBy("labels")
        .agg(
            F.sum("moves").alias("attempts"),
            (F.sum("won") / F.sum("moves")).alias("chance"),
            (F.sum("redialled") / F.sum("moves")).alias("redials"),
        )
        .withColumn("state", monotonically_increasing_id())
    )
    coefficients = (
        transitions.join(
            states.selectExpr("labels", "state AS origin", "attempts"), "labels"
        )
        .join(states.selectExpr("labels AS next_labels", "state"), "next_labels")
        .selectExpr("origin", "state", "moves / attempts AS share")
    )
    constants = states.selectExpr("state AS origin", "chance", "redials")
    solution = _solve_equations(
        coefficients.unionByName(constants, allowMissingColumns=True)
    )
    return (
        states.selectExpr(
            "state", "labels.*", "attempts", "chance AS next_answer_chance"
        )
        .join(
            solution.selectExpr(
                "state", "chance AS eventual_chance", "redials AS expected_redials"
            ),
            "state",
        )
        .drop("state")
    )
