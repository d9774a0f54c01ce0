"""Near-duplicate clustering: BagMinHash LSH finds candidates, and exact weighted Jaccard similarity verifies them.

Every pair of texts that shares a band is resolved without enumerating all pairs:

1. Texts with identical shingle bags are collapsed into one node.
2. In each LSH bucket, all nodes are compared with the most central one. This connects almost every duplicate cluster.
3. If a bucket still spans several components, its cross-component pairs are compared in tiles of bounded size, which
   emit only edges that merge components. Hot buckets caused by common passages are first pruned with an exact bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.bag_minhash import (
    ShingleBags,
    JaccardScorer,
    compute_signatures,
    weighted_jaccard,
)
from skylag.llm.blocks import PackedTexts, apply_block_udf, map_blocks
from skylag.llm.corpus import (
    KEY,
    MAX_DOC_ID,
    select_keyed_documents,
    read_corpus_table,
    sanitized_text,
    join_document_results,
)
from skylag.operators.components import connected_components
from skylag.operators.sizes import groups_within_limit
from skylag.operators.skew import salted_join
from skylag.workspace import materialize_as_table

BLOCK_BYTES = 1 << 17
# When sizing tiles, a text's load is its length in bytes divided by this value, rounded up.
BYTES_PER_LOAD_UNIT = 1 << 16
# Beyond this many strips, pruning a bucket is cheaper than replicating each of its texts across the tiles.
HOT_BUCKET_STRIPS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 100,000 at the threshold and far lower for more similar
    pairs. A lower threshold needs fewer `rows` per band. `tile_side` only affects how the work is partitioned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6
    tile_side: int = 128

    @property
    def places(self) -> int:
        return self.bands * self.rows

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature positions: five standard deviations below the mean at the threshold."""
        return self.places * self.threshold - 5 * math.sqrt(
            self.places * self.threshold * (1 - self.threshold)
        )


def group_near_duplicates(
    documents: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates transitively and add `class_id` (the smallest doc_id), `class_size` and `is_duplicate`.

    Two texts are near-duplicates if the weighted Jaccard similarity of their shingle bags reaches the threshold. Case
    and whitespace type are ignored, and a text shorter than a shingle counts as one shingle. Every document in a
    cluster except the one with the smallest id is a duplicate; ties are broken by a checksum of the text. A text
    without words, including a null one, forms a singleton cluster. Duplicate rows get identical results, and each
    counts toward `class_size`. A cluster with only null ids has a null `class_id`.
    Texts are never truncated, empty input gives empty output, and existing columns with output names are overwritten.
    """
    texts = select_keyed_documents(documents).select(*KEY, sanitized_text())
    sketch = apply_block_udf(
        lambda: partial(_compute_sketches, nearness=nearness),
        "digest long, signature binary",
        "text",
        block_bytes=BLOCK_BYTES,
    )
    sketches = materialize_as_table(
        texts.select(*KEY, sketch.alias("sketch")).select(*KEY, "sketch.*")
    )
    sketches = sketches.filter("digest IS NOT NULL").withColumn(
        "check", F.xxhash64("signature")
    )
    doc_digests = sketches.groupBy(*KEY, "digest", "check").count()
    nodes = materialize_as_table(
        sketches.groupBy("digest", "check", "signature")
        .agg(
            F.min("doc").alias("doc"),
            F.min_by("version", "doc").alias("version"),
            F.count("*").alias("size"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    components = _find_components(nodes, texts, nearness)
    labeled_nodes = nodes.join(components, "node", "left").select(
        "digest", "check", "size", F.coalesce("component", "node").alias("component")
    )
    members = salted_join(doc_digests, labeled_nodes, ["digest", "check"])
    members = materialize_as_table(members.select(*KEY, "count", "component"))
    clusters = members.groupBy("component").agg(
        F.min(F.struct(*KEY)).alias("first"), F.sum("count").alias("size")
    )
    assignments = salted_join(
        members, clusters.filter("size > 1"), ["component"]
    ).select(
        *KEY,
        "size",
        F.col("first.doc").alias("first"),
        (F.struct(*KEY) != F.col("first")).alias("later"),
    )

    def build_result(assignment: Column) -> Column:
        return F.struct(
            F.coalesce(
                F.nullif(assignment["first"], F.lit(MAX_DOC_ID)),
                F.col("doc_id").cast("long"),
            ).alias("class_id"),
            F.coalesce(assignment["size"], F.lit(1)).alias("class_size"),
            assignment["later"].eqNullSafe(True).alias("is_duplicate"),
        )

    return join_document_results(documents, assignments, build_result)


def keep_one_per_cluster(clustered: DataFrame) -> DataFrame:
    """Keep exactly one row per cluster from the output of `group_near_duplicates`, even if that row is duplicated."""
    canonical = clustered.filter("NOT is_duplicate")
    return canonical.filter("class_size = 1").union(
        canonical.filter("class_size > 1").dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(block: pa.RecordBatch, nearness: SimilarityConfig) -> dict:
    bags = ShingleBags.of(block["text"], nearness.shingle_words)
    signatures = PackedTexts(
        compute_signatures(bags, nearness.places).ravel(),
        np.arange(len(block) + 1) * nearness.places,
    )
    return {
        "digest": pa.array(bags.digests(), mask=bags.totals() == 0),
        "signature": signatures.to_arrow(),
    }


def _find_components(
    nodes: DataFrame, texts: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of every `node` that has a near-duplicate."""
    band = F.explode(F.sequence(F.lit(0), F.lit(nearness.bands - 1))).alias("band")
    band_values = F.substring(
        "signature", F.col("band") * nearness.rows + 1, F.lit(nearness.rows)
    )
    # Encode the band index in the bucket id so that it can be recovered as `bucket % bands`.
    bucket = F.pmod(
        F.xxhash64(band_values), F.lit(MAX_DOC_ID // nearness.bands)
    ) * nearness.bands + F.col("band")
    node_buckets = nodes.select("node", "signature", band).select(
        "node", bucket.alias("bucket")
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize_as_table(
        salted_join(node_buckets, shared_buckets, ["bucket"])
    )

    # Measure centrality by bucket collisions, since an original shares the most buckets with its copies.
    centrality = members.groupBy("node").agg(
        F.sum(F.col("size") - 1).alias("centrality")
    )
    load = F.ceil(F.octet_length("text") / BYTES_PER_LOAD_UNIT).alias("load")
    candidates = materialize_as_table(
        nodes.join(centrality, "node")
        .join(texts, KEY)
        .select("node", "centrality", "signature", "text", load)
    )
    # Duplicate input rows give a node several identical texts, which would fan out in every downstream join.
    if not groups_within_limit(candidates, ["node"], most_rows=1):
        candidates = materialize_as_table(candidates.dropDuplicates(["node"]))
    components = connected_components(_edges_to_centres(members, candidates, nearness))
    return connected_components(
        _cross_component_edges(members, components, candidates, nearness).union(
            components
        )
    )


def _edges_to_centres(
    members: DataFrame, candidates: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    def verify_pairs(block: pa.RecordBatch) -> dict:
        bags = (
            ShingleBags.of(block[name], nearness.shingle_words)
            for name in ("text", "centre_text")
        )
        matches = block.filter(weighted_jaccard(*bags) >= nearness.threshold)
        return {"src": matches["node"], "dst": matches["centre"]}

    buckets = (
        members.join(candidates.select("node", "centrality"), "node")
        .groupBy("bucket", "size")
        .agg(F.max(F.struct("centrality", "node"))["node"].alias("centre"))
    )
    pairs = (
        salted_join(members.drop("size"), buckets, ["bucket"])
        .select("node", "centre")
        .filter("node != centre")
    )
    pairs = materialize_as_table(pairs.distinct())
    texts = candidates.select("node", "text")
    pair_counts = pairs.groupBy("centre").agg(F.count("*").alias("size"))
    centres = pair_counts.join(texts.toDF("centre", "centre_text"), "centre")
    text_pairs = salted_join(pairs.join(texts, "node"), centres, ["centre"])
    pair_bytes = F.octet_length("text").cast("long") + F.octet_length("centre_text")
    sized_pairs = text_pairs.select(pair_bytes, "node", "centre", "text", "centre_text")
    return map_blocks(sized_pairs, verify_pairs, "src long, dst long", BLOCK_BYTES)


def _cross_component_edges(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    nearness: SimilarityConfig,
) -> DataFrame:
    """Find the edges between components that the comparisons with bucket centres missed."""
    labels = candidates.select("node", "load").join(components, "node", "left")
    labels = labels.withColumn("component", F.coalesce("component", "node"))
    members = materialize_as_table(
        members.filter("size > 2").select("bucket", "node").join(labels, "node")
    )
    mixed_buckets = _multi_component_buckets(members)
    hot_buckets = mixed_buckets.filter(
        F.col("size") - F.col("largest.load") > HOT_BUCKET_STRIPS * nearness.tile_side
    )
    if not hot_buckets.isEmpty():
        members = materialize_as_table(
            _prune_hot_buckets(members, hot_buckets, candidates, nearness)
        )
        mixed_buckets = _multi_component_buckets(members)

    # Hash-partition a bucket's largest component and its remaining nodes into separate strips. A tile is a pair of
    # strips, at least one of which is from outside the largest component.
    rest_strips = F.ceil((F.col("size") - F.col("largest.load")) / nearness.tile_side)
    largest_strips = F.ceil(F.col("largest.load") / nearness.tile_side)
    in_largest = F.col("component") == F.col("largest.component")
    node_hash = F.xxhash64("node")
    strip = F.when(
        in_largest, rest_strips + F.pmod(node_hash, largest_strips)
    ).otherwise(F.pmod(node_hash, rest_strips))
    paired_strip_ids = F.sequence(
        F.lit(0), rest_strips + F.when(in_largest, 0).otherwise(largest_strips) - 1
    )
    tiles = (
        salted_join(members, mixed_buckets, ["bucket"])
        .select(
            "bucket",
            "node",
            "component",
            strip.alias("strip"),
            F.array_remove(paired_strip_ids, strip).alias("others"),
        )
        .join(candidates, "node")
        .withColumn("other", F.explode("others"))
        .groupBy("bucket", F.least("strip", "other"), F.greatest("strip", "other"))
        .agg(
            F.sum(F.octet_length("text")).alias("n_bytes"),
            F.collect_list(F.struct("component", "signature", "text")).alias("members"),
        )
        .select("n_bytes", "members", (F.col("bucket") % nearness.bands).alias("band"))
    )

    def find_edges(block: pa.RecordBatch) -> dict:
        tiles = zip(block["members"], block["band"].to_pylist())
        edges = [
            edge
            for tile, band in tiles
            for edge in _tile_edges(tile.values, band, nearness)
        ]
        return dict(zip(("src", "dst"), np.array(edges, np.int64).reshape(-1, 2).T))

    return map_blocks(tiles, find_edges, "src long, dst long")


def _multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span several components, with their total load (`size`) and `largest` component."""
    component_loads = (
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
    )
    buckets = component_loads.agg(
        F.sum("load").alias("size"),
        F.max(F.struct("load", "component")).alias("largest"),
    )
    return buckets.filter("largest.load < size")


def _prune_hot_buckets(
    members: DataFrame,
    hot_buckets: DataFrame,
    candidates: DataFrame,
    nearness: SimilarityConfig,
) -> DataFrame:
    """Remove texts from `hot_buckets` that provably match no other component in any of those buckets.

    A common passage, or an original with many heavily edited copies, fills buckets with texts below the threshold.
    Two facts give an upper bound on similarity: a text's overlap with any one text is at most its overlap with all
    others combined, which needs only a shingle count, and the other text is no shorter than the shortest in the bucket.
    """

    def explode_shingles(block: pa.RecordBatch) -> dict:
        bags = ShingleBags.of(block["text"], nearness.shingle_words)
        id_columns = {
            name: block[name].take(bags.rows()) for name in ("node", "component")
        }
        return id_columns | {
            "shingle": bags.shingles(),
            "weight": bags.weights,
            "total": bags.totals()[bags.rows()],
        }

    hot_members = materialize_as_table(
        salted_join(members, hot_buckets, ["bucket"]).select(*members.columns)
    )
    texts = candidates.join(
        hot_members.select("node", "component").distinct(), "node"
    ).select("text", "node", "component")
    schema = "shingle long, weight int, node long, component long, total double"
    shingles = map_blocks(texts, explode_shingles, schema, BLOCK_BYTES)
    agg_exprs = F.expr("min(component) < max(component) AS common"), F.count("*").alias(
        "size"
    )
    shared_shingles = materialize_as_table(
        shingles.groupBy("shingle").agg(*agg_exprs).filter("common")
    )
    overlaps = (
        salted_join(shingles, shared_shingles, ["shingle"])
        .groupBy("node", "total")
        .agg(F.sum("weight").alias("overlap"))
    )
    eligible = materialize_as_table(
        hot_members.join(
            overlaps.filter(F.expr("overlap / total") >= nearness.threshold), "node"
        )
    )
    min_lengths = eligible.groupBy("bucket").agg(
        F.min("total").alias("shortest"), F.count("*").alias("size")
    )
    upper_bound = F.expr("overlap / (total + greatest(shortest - overlap, 0))")
    remaining = salted_join(eligible, min_lengths, ["bucket"]).filter(
        upper_bound >= nearness.threshold
    )
    return members.join(hot_members, ["bucket", "node"], "left_anti").unionByName(
        remaining.select(*members.columns)
    )


def _tile_edges(
    members: pa.StructArray, band: int, nearness: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return enough edges to merge a tile's matching components. A pair is checked only in its first shared band."""
    components, signatures, texts = members.flatten()
    components, signatures = components.to_numpy().copy(), PackedTexts.of(
        signatures
    ).data.reshape(-1, nearness.bands, nearness.rows)
    edges, scorer = [], None
    for i in range(1, len(members)):
        candidates = np.flatnonzero(components[:i] != components[i])
        match_mask = signatures[candidates] == signatures[i]
        eligible = np.flatnonzero(
            np.count_nonzero(match_mask, axis=(1, 2)) >= nearness.least_agreement
        )
        candidates = candidates[
            eligible[~match_mask[eligible, :band].all(axis=2).any(axis=1)]
        ]
        if len(candidates):
            scorer = scorer or JaccardScorer(
                ShingleBags.of(texts, nearness.shingle_words)
            )
            matched_components = np.unique(
                components[candidates[scorer(i)[candidates] >= nearness.threshold]]
            )
            edges += [(components[i], other) for other in matched_components]
            components[np.isin(components, matched_components)] = components[i]
    return edges


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    clustered = group_near_duplicates(read_corpus_table(spark, data_dir))
    return clustered.select("doc_id", "class_id", "class_size", "is_duplicate")
