"""Queries on redials, by call and by phone number."""

from pyspark.sql import DataFrame, SparkSession

from dialscope.operators import dial_load, number_links, redial_chain, redials
from dialscope.queries.inputs import read_typed_calls


def redialed_call_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that were attempted on more than one phone number."""
    return redials.redialed_call_ids(read_typed_calls(spark, data_dir))


def missing_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls with gaps in their attempt sequence."""
    return redials.missing_attempts(read_typed_calls(spark, data_dir))


def attempt_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incremental share of calls answered with each additional attempt."""
    return redials.attempt_funnel(read_typed_calls(spark, data_dir))


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome transitions between attempts, with the redial delay and how often the phone number changed."""
    return redials.outcome_transitions(read_typed_calls(spark, data_dir))


def eventual_answer_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of an eventual answer and the expected redial count for each type of failed attempt."""
    return redial_chain.compute_eventual_answer_probability(
        read_typed_calls(spark, data_dir)
    )


def over_dialed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers dialled more than six times within 24 hours."""
    return dial_load.find_over_dialed_numbers(read_typed_calls(spark, data_dir))


def linked_number_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster phone numbers linked by shared call IDs into contacts or households."""
    return number_links.cluster_linked_numbers(read_typed_calls(spark, data_dir))
