"""Near-duplicate detection using MinHash LSH with tensored banding and exact verification.

Each text gets a small set of half-keys, and each pair of half-keys forms the key of one hash table (Andoni and
Indyk, "Efficient algorithms for substring near neighbor problem", 2006). This builds 496 tables from 96 minhashes
instead of 2,976.

Candidate pairs within a bucket are never enumerated. Identical shingle sets are first deduplicated into one node.
Nodes that share an LSH key form a candidate group (`family`), which is verified in bounded-size blocks that each
return only a spanning forest. Groups larger than one block, such as all documents sharing a long passage, are first
split by exact prefix filtering.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dialscope.llm.batches import to_list_array, map_texts, matrix_to_list_array
from dialscope.llm.corpus import row_key, sanitize_text, join_findings
from dialscope.llm.shingles import half_keys, build_shingle_sets, find_similar_groups
from dialscope.operators.components import connected_components
from dialscope.operators.skew import SkewAwareLookup
from dialscope.scratch import Workspace, checkpoint

# Fixed overhead added to each text's shingle count, so the block weight also limits the number of texts per block.
_TEXT_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters. `block_weight` controls task size and never affects results."""

    percent: int = 75
    shingle_words: int = 5
    half_keys: int = 32
    minhashes_per_half: int = 3
    block_weight: int = 2**19

    def miss_chance(self) -> float:
        """Return the false negative probability for two sets exactly at the threshold (6e-7 by default)."""
        match_prob = (self.percent / 100) ** self.minhashes_per_half
        num_halves = self.half_keys
        return (1 - match_prob) ** num_halves + num_halves * match_prob * (
            1 - match_prob
        ) ** (num_halves - 1)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        shingle_sets = build_shingle_sets(batch, config.shingle_words)
        half_key_matrix = half_keys(
            shingle_sets, config.half_keys, config.minhashes_per_half
        )
        return [
            shingle_sets.sizes(),
            pa.array(shingle_sets.fingerprints()),
            matrix_to_list_array(half_key_matrix),
        ]

    return map_texts(
        texts,
        sketch_batch,
        "n_shingles bigint, fingerprint binary, halves array<bigint>",
    )


def _build_lsh_keys(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each node's `key` per LSH table, skipping keys that cannot collide because a half-key is unique."""
    halves = nodes.select("node", explode("halves").alias("half"))
    shared_halves = workspace.store(
        halves.groupBy("half").count().filter("count > 1").drop("count")
    )
    halves_by_node = (
        halves.join(shared_halves, "half")
        .groupBy("node")
        .agg(sort_array(collect_list("half")).alias("halves"))
    )
    right_halves = F.slice("halves", col("at") + 2, size("halves"))
    return (
        workspace.store(halves_by_node.filter(size("halves") > 1))
        .select("node", "halves", posexplode("halves").alias("at", "left"))
        .select("node", "left", explode(right_halves).alias("right"))
        .select("node", xxhash64("left", "right").alias("key"))
    )


def _find_candidate_groups(keys: DataFrame, workspace: Workspace) -> DataFrame:
    """Group nodes that share a `key` into connected components (`family`) by linking each to the key's minimum node."""
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("a"), F.max("node").alias("b")
    )
    shared_buckets = workspace.store(buckets.filter("a <> b").drop("b"))
    edges = (
        keys.join(shared_buckets, "key")
        .filter("a <> node")
        .selectExpr("a", "node AS b")
        .distinct()
    )
    return connected_components(edges, workspace).toDF("node", "family")


def _required_block_count(config: SimilarityConfig, predicate: str = "true") -> Column:
    weight = when(expr(predicate), col("n_shingles") + _TEXT_WEIGHT).otherwise(0)
    return least(ceil(F.sum(weight) / config.block_weight), count_if(expr(predicate)))


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


def _select_rarest_shingles(
    members: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return each node's shared prefix shingles (`rarest`) and a score of how common its shingles are (`typical`).

    This is prefix filtering: under any global ordering, two sets with similarity t overlap within the first 1 - t
    fraction of their shingles (Chaudhuri, Ganti and Kaushik, 2006). Sorting by ascending document frequency puts
    common passages last, so they do not link documents.
    """

    def extract_shingles(batch: pa.Array) -> list:
        shingle_sets = build_shingle_sets(batch, config.shingle_words)
        return [to_list_array(shingle_sets.values.view("int64"), shingle_sets.bounds)]

    node_shingles = map_texts(
        members.select("node", "n_shingles", "text"),
        extract_shingles,
        "shingles array<bigint>",
    )
    postings = node_shingles.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    doc_frequencies = workspace.store(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    min_overlap = expr(f"(n_shingles * {config.percent} + 99) div 100")
    prefix = F.slice(
        "shared.shingle",
        1,
        greatest(size("shared") - min_overlap + 1, lit(0)).cast("int"),
    )
    return workspace.store(
        postings.join(doc_frequencies, "shingle")
        .groupBy("node", "n_shingles")
        .agg(
            sort_array(collect_list(struct("count", "shingle"))).alias("shared"),
            F.sum("count").alias("held"),
        )
        .select(
            "node",
            prefix.alias("rarest"),
            (col("held") / col("n_shingles")).alias("typical"),
        )
    )


def _find_verified_edges(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges (`a`, `b`) connecting similar nodes within each `tile`. A tile's `pivot`, if any, is always `a`."""

    def build_spanning_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("pivot", "descending")])
        nodes = tile["node"].to_numpy()
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        roots = nodes[find_similar_groups(shingle_sets, config.percent)]
        return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})

    grouped = tiles.select("tile", "pivot", "node", "text").groupBy("tile")
    return grouped.applyInArrow(build_spanning_edges, "a bigint, b bigint")


def _build_non_core_tiles(
    members: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Pair blocks into tiles so that each non-`core` member is compared with every other member of its group."""
    block_counts = members.groupBy("family").agg(
        _required_block_count(config, "NOT core").alias("loose"),
        _required_block_count(config, "core").alias("firm"),
    )
    block = when(col("core"), col("loose") + _assign_block("firm")).otherwise(
        _assign_block("loose")
    )
    return (
        members.join(workspace.store(block_counts.filter("loose > 0")), "family")
        .withColumn("block", block)
        .withColumn(
            "other", explode(expr("sequence(0, loose + if(core, 0, firm) - 1)"))
        )
        .withColumn(
            "tile",
            struct("family", least("block", "other"), greatest("block", "other")),
        )
    )


def _find_large_group_edges(
    candidates: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return spanning edges for candidate groups larger than one block.

    Candidates are regrouped by their rarest shingles. Each block is then verified together with the group's pivot,
    its most typical text. Members connected to the pivot need not be compared with each other, so a large cluster
    of near-duplicates takes linear work. Only the remaining members are compared across blocks.
    """
    prefixes = _select_rarest_shingles(candidates, config, workspace)
    groups = _find_candidate_groups(
        prefixes.select("node", explode("rarest").alias("key")), workspace
    )
    regrouped = workspace.store(
        candidates.select("node", "n_shingles", "text")
        .join(groups, "node")
        .join(prefixes, "node")
    )
    group_layout = regrouped.groupBy("family").agg(
        _required_block_count(config).alias("blocks"),
        max_by("node", struct("typical", "node")).alias("a"),
    )
    members = regrouped.join(workspace.store(group_layout), "family").withColumn(
        "pivot", expr("node = a")
    )
    block_ids = when(col("pivot"), expr("sequence(0, blocks - 1)")).otherwise(
        array(_assign_block("blocks"))
    )
    tiles = members.withColumn("block", explode(block_ids)).withColumn(
        "tile", struct("family", "block")
    )
    intra_block_edges = workspace.store(_find_verified_edges(tiles, config))

    core_flags = intra_block_edges.selectExpr("a", "b AS node", "true AS core")
    flagged = (
        members.filter("blocks > 1 AND NOT pivot")
        .join(core_flags, ["a", "node"], "left")
        .fillna({"core": False})
    )
    flagged = workspace.store(
        flagged.select("family", "node", "n_shingles", "text", "pivot", "core")
    )
    return intra_block_edges.unionByName(
        _find_verified_edges(_build_non_core_tiles(flagged, config, workspace), config)
    )


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return enough verified edges to span each connected component of the similarity graph."""
    members = nodes.select("node", "row_key", "n_shingles").join(
        _find_candidate_groups(_build_lsh_keys(nodes, workspace), workspace), "node"
    )
    block_counts = workspace.store(
        members.groupBy("family").agg(_required_block_count(config).alias("blocks"))
    )
    member_lookup = SkewAwareLookup(
        workspace.store(members.join(block_counts, "family")), "row_key"
    )
    candidates = workspace.store(
        member_lookup.attach(texts, "inner")
        .drop("row_key", "doc_id")
        .dropDuplicates(["node"])
    )
    small_groups = candidates.filter("blocks = 1").withColumns(
        {"tile": col("family"), "pivot": lit(False)}
    )
    edges = _find_verified_edges(small_groups, config)
    large_groups = candidates.filter("blocks > 1")
    return (
        edges
        if large_groups.isEmpty()
        else edges.unionByName(_find_large_group_edges(large_groups, config, workspace))
    )


def _assign_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `row_key`, `doc_id`, `n_shingles` and group representative (`leader`, the lowest-id row)."""
    texts = docs.select(row_key(), "doc_id", sanitize_text())
    row_identity = struct(isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.store(_compute_sketches(texts, config))
        by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        nodes = workspace.store(
            by_fingerprint.agg(
                F.min(row_identity).alias("first"), any_value("halves").alias("halves")
            ).withColumns(
                {"row_key": col("first.row_key"), "node": monotonically_increasing_id()}
            )
        )
        roots = connected_components(
            _find_similarity_edges(texts, nodes, config, workspace), workspace
        ).toDF("node", "root")
        nodes_with_root = nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        representatives = workspace.store(
            nodes_with_root.groupBy("root").agg(F.min("first").alias("leader"))
        )
        assignments = sketches.join(
            nodes_with_root.join(representatives, "root").select(
                "fingerprint", "leader"
            ),
            "fingerprint",
            "left",
        )
        return checkpoint(
            assignments.select(
                "row_key",
                "doc_id",
                "n_shingles",
                coalesce("leader", row_identity).alias("leader"),
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest id in the connected component) and `kept` per row.

    Documents are linked if the Jaccard similarity of their full shingle sets is at least `config.percent`.
    Null texts and texts with no words are never linked. `kept` is true when `doc_id` equals `component_id`,
    including for duplicates of that row. Rows with a null id are linked normally; they get a null `component_id`
    and are kept only if their component has no non-null id.
    """
    return _assign_representatives(docs, config).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one copy of each group's lowest-id row and preserving all columns."""
    row_counts = (
        _assign_representatives(docs, config)
        .groupBy("row_key", expr("row_key = leader.row_key AS leads"))
        .count()
    )
    flagged = join_findings(
        docs, checkpoint(row_counts.filter("count > 1 OR NOT leads").drop("count"))
    )
    deduped_representatives = flagged.filter("leads").dropDuplicates(["row_key"])
    return (
        flagged.filter("leads IS NULL")
        .unionByName(deduped_representatives)
        .select("doc.*")
    )
