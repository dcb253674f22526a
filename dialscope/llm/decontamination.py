"""Detect benchmark questions in a corpus, even when their numbers, names and units have been substituted.

Both sides are converted to templates (see `templates`), whose token windows are hashed and joined. Matches within
an alignment must fill the slots consistently: where the question repeats a value, so must the document.

Common phrases such as "which of the following is" occur in many questions and documents, so they are not used to
generate candidate pairs. A document is paired with an item only on the item's rarer windows, then aligned against
all of its windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from dialscope.llm.batches import matrix_to_list_array, iter_batch_slices
from dialscope.llm.corpus import row_key, sanitize_text, join_findings
from dialscope.llm.templates import NAME, UNIT, WORD, Canonicaliser
from dialscope.llm.words import hash_windows
from dialscope.scratch import Workspace, checkpoint

# Maximum size of the Bloom filter over benchmark windows, in 64-bit words (16 MiB).
_MAX_FILTER_WORDS = 2**21
_BLOOM_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class MatchConfig:
    """Leak thresholds: a document must match `min_verbatim_tokens` of an item, or `min_coverage` of its template.

    Matching uses windows of `window_tokens` tokens that contain at least `min_window_words` non-slot tokens.
    """

    window_tokens: int = 6
    min_window_words: int = 2
    min_verbatim_tokens: int = 13
    min_coverage: float = 0.6


def _extract_template_windows(
    texts: DataFrame, config: MatchConfig, bloom: Broadcast | None = None
) -> DataFrame:
    """Extract the windows of both template readings of each `key` and `text`, prefiltered by `bloom` if given."""
    width = config.window_tokens

    def probe_bloom_filter(hashes: np.ndarray) -> np.ndarray:
        indices = np.arange(len(hashes))
        if bloom is not None:
            words = bloom.value[hashes.view(np.int64) & (len(bloom.value) - 1)]
            indices = np.flatnonzero(words)
            for shift in _BLOOM_SHIFTS:
                indices = indices[
                    words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
                ]
        return indices

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in iter_batch_slices(batches):
            for reading, template in enumerate(canonicaliser.readings(batch["text"])):
                hashes, starts = hash_windows(
                    template.shapes, template.owners, width, seed=reading << 32
                )
                selected = probe_bloom_filter(hashes)
                tokens = starts[selected, None] + np.arange(width)
                has_enough_words = (template.kinds[tokens] == WORD).sum(
                    axis=1
                ) >= config.min_window_words
                selected = selected[has_enough_words]
                tokens = tokens[has_enough_words]
                text_indices = template.owners[starts[selected]]
                first, end = (
                    np.searchsorted(template.owners, text_indices, side)
                    for side in ("left", "right")
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(text_indices),
                        "shape": hashes[selected].view(np.int64),
                        "reading": np.full(len(selected), reading),
                        "at": starts[selected] - first,
                        "n_tokens": end - first,
                        "kinds": matrix_to_list_array(
                            template.kinds[tokens].astype(np.int8)
                        ),
                        "fills": matrix_to_list_array(
                            template.values[tokens].view(np.int64)
                            * (template.kinds[tokens] != WORD)
                        ),
                    }
                )

    schema = "shape bigint, reading bigint, at bigint, n_tokens bigint, kinds array<tinyint>, fills array<bigint>"
    return texts.mapInArrow(
        extract_windows, f"key {dict(texts.dtypes)['key']}, {schema}"
    )


def _build_bloom_filter(item_windows: DataFrame) -> Broadcast:
    """Broadcast a size-capped Bloom filter that drops nearly all corpus windows before the join.

    If the filter saturates, more windows are shuffled.
    """
    words = np.zeros(
        min(8 << item_windows.count().bit_length(), _MAX_FILTER_WORDS), np.int64
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(shape, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    bitmasks = (
        item_windows.groupBy(expr(f"shape & {len(words) - 1}"))
        .agg(expr(f"bit_or({bits})"))
        .toArrow()
    )
    words[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return item_windows.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def _has_consistent_substitutions(tokens: Column) -> Column:
    """Check that each number and name in the item has one replacement, and that no two names share one."""
    slots = F.filter(tokens, lambda token: ~token["kind"].isin(WORD, UNIT))
    pairs = array_distinct(
        transform(slots, lambda slot: slot.dropFields("at", "verbatim"))
    )
    names = F.filter(pairs, lambda pair: pair["kind"] == NAME)
    has_single_replacement = size(array_distinct(pairs["asked"])) == size(pairs)
    return has_single_replacement & (
        size(array_distinct(names["found"])) == size(names)
    )


def _explode_window_tokens(item_windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode each window into one row per token, with `step` as the offset from the window start."""
    return item_windows.withColumn(
        "step", explode(lit(list(range(config.window_tokens))))
    )


def _anchors(item_windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the blocking keys of each `item`: window hashes of which any leak must contain at least one.

    The windows most frequent in the corpus (`sightings`) are excluded, as long as together they cover too few
    tokens to count as a leak.
    """
    coverage_tokens = floor(col("item.n_tokens") * config.min_coverage)
    min_tokens = greatest(
        least(coverage_tokens, lit(config.min_verbatim_tokens)), lit(1)
    ).cast("int")
    thresholds = (
        _explode_window_tokens(item_windows, config)
        .groupBy("item", expr("at + step"))
        .agg(F.max("sightings").alias("sightings"))
        .groupBy("item")
        .agg(
            try_element_at(
                sort_array(collect_list("sightings"), asc=False), min_tokens
            ).alias("most")
        )
    )
    return (
        item_windows.join(thresholds, "item")
        .filter("sightings <= most")
        .select("item", "shape")
        .distinct()
    )


def _match_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    config: MatchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return all matching windows for each document-item pair that shares an anchor."""
    doc_side = doc_windows.selectExpr(
        "key AS row_key", "shape", "at AS found_at", "fills AS found"
    )
    item = expr("struct(key AS item_id, reading, n_tokens) AS item")
    item_side = item_windows.select(item, "shape", "at", "kinds", "fills")
    with_counts = workspace.store(
        item_side.join(
            doc_side.groupBy("shape").agg(count("*").alias("sightings")), "shape"
        )
    )
    candidates = (
        doc_side.join(_anchors(with_counts, config), "shape")
        .select("row_key", "item")
        .distinct()
    )
    return candidates.join(with_counts, "item").join(doc_side, ["row_key", "shape"])


def _alignments(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Collect the item `tokens` matched per document and offset, with item (`asked`) and document (`found`) slot values."""
    token = expr(
        "struct(at + step AS at, kinds[step] AS kind, fills[step] AS asked, found[step] AS found, "
        "fills = found AS verbatim)"
    )
    return (
        _explode_window_tokens(matches, config)
        .groupBy(
            "row_key",
            "item.item_id",
            "item.reading",
            "item.n_tokens",
            expr("found_at - at"),
        )
        .agg(collect_set(token).alias("tokens"))
    )


def _find_leaks_by_row_key(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the `leaks` of each contaminated `row_key`."""

    def count_positions(tokens: Column) -> Column:
        return size(array_distinct(flatten(collect_set(tokens["at"]))))

    with Workspace(docs.sparkSession, "decontamination") as workspace:
        item_windows = workspace.store(
            _extract_template_windows(
                benchmark.select(col("item_id").alias("key"), sanitize_text()), config
            )
        )
        texts = docs.select(row_key().alias("key"), sanitize_text())
        doc_windows = workspace.store(
            _extract_template_windows(texts, config, _build_bloom_filter(item_windows))
        )
        tokens = col("tokens")
        counts_by_reading = (
            _alignments(
                _match_windows(doc_windows, item_windows, config, workspace), config
            )
            .groupBy("row_key", "item_id", "reading", "n_tokens")
            .agg(
                count_positions(
                    when(_has_consistent_substitutions(tokens), tokens)
                ).alias("consistent"),
                count_positions(
                    F.filter(tokens, lambda token: token["verbatim"])
                ).alias("verbatim"),
            )
        )
        scores = counts_by_reading.groupBy("row_key", "item_id").agg(
            F.max(greatest("consistent", "verbatim") / col("n_tokens")).alias(
                "coverage"
            ),
            F.max("verbatim").alias("verbatim_tokens"),
            (F.max("consistent") > F.max("verbatim")).alias("reparameterised"),
        )
        is_leak = expr(
            f"coverage >= {config.min_coverage} OR verbatim_tokens >= {config.min_verbatim_tokens}"
        )
        leak = struct("item_id", "coverage", "verbatim_tokens", "reparameterised")
        return checkpoint(
            scores.filter(is_leak)
            .groupBy("row_key")
            .agg(sort_array(collect_list(leak)).alias("leaks"))
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's `doc_id`, a `contaminated` flag, and its `leaks` sorted by `item_id`.

    Each leak reports the `coverage` of the item's tokens, the number of `verbatim_tokens`, and whether it is
    `reparameterised`. Null and empty texts never match, nor do items shorter than one window, which are too short
    to be evidence of a leak. Duplicate items count once, and an empty benchmark flags no documents.
    """
    annotated = join_findings(
        docs.select("doc_id", "text"), _find_leaks_by_row_key(docs, benchmark, config)
    )
    return annotated.selectExpr(
        "doc.doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that `find_leaks` flags as contaminated, preserving all columns."""
    return (
        join_findings(docs, _find_leaks_by_row_key(docs, benchmark, config))
        .filter("leaks IS NULL")
        .select("doc.*")
    )
