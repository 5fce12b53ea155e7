"""Exact Jaccard similarity self-join on word shingles using vertical partitioning.

As in FS-Join (Rong et al., 2017), the global shingle order is partitioned into fragments, which
splits every set into segments. A candidate pair's overlap is counted per fragment and then summed.

Prefix filtering requires candidates to share one of their rarest shingles. To find connected
components, each set is first compared with its most likely leader, which connects a near-duplicate
cluster using fewer pairs than it has members. This is repeated with random leaders while long
posting lists still span several components and each round makes enough progress. Finally, every
candidate pair that could still merge two components is verified. All filters use upper bounds on
the overlap, so there are no false negatives.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count, pairwise
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    col,
    expr,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    struct,
    xxhash64,
)

from pointsmith.llm.linking import replicate_into_tiles, with_component_ids
from pointsmith.llm.shingle_sets import PARITY_WORDS, build_shingle_sets
from pointsmith.operators.components import connected_components
from pointsmith.operators.joins import filter_by_keys, join_lookup
from pointsmith.operators.sizing import will_be_broadcast
from pointsmith.sources.scratch import materialize

# Resampling leaders costs about as much as comparing each posting with this many blocks.
_SKEW_THRESHOLD_BLOCKS = 4


class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles meet a Jaccard ``threshold``.

    A text with fewer words is a single shingle. A text that is null or has no words yields an empty
    set and has no links. The threshold is inclusive. Every row is treated as a document, including
    duplicates and rows with null keys. Other columns are ignored. ``fragments`` and ``block_rows``
    control task size and do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        words: int = 5,
        threshold: float = 0.8,
        key: str = "doc_id",
        text: str = "text",
        fragments: int = 8,
        block_rows: int = 256,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        ratio = Fraction(threshold).limit_denominator(10**6)
        self._part, self._whole = ratio.as_integer_ratio()
        self._key, self._block_rows = key, block_rows
        self._documents = materialize(
            build_shingle_sets(docs, words, ratio, key, text), "shingle-sets"
        )
        # Prefix filter: sets with no prefix shingle in common cannot meet the threshold.
        prefix = f"slice(shared, 1, size(shared) - (size * {self._part} - 1) DIV {self._whole})"
        distinct_sets = (
            self._documents.drop("key")
            .filter("size(shared) > 0")
            .dropDuplicates(["node"])
        )
        self._sets = materialize(
            distinct_sets.selectExpr(
                "*", "size(shared) AS n_shared", f"{prefix} AS prefix"
            ),
            "sets",
        )
        self._segments = _split_into_segments(self._sets, fragments)

    def components(self) -> DataFrame:
        """Return each document's key, ``n_shingles`` and ``component_id`` (smallest connected key)."""
        initial_postings = self._postings(self._sets, "node AS component")
        components = self._connect(
            self._pairs_with_leaders(initial_postings, expr("rest / size"))
        )
        prev_comparisons = inf
        for attempt in count():
            unresolved = self._contested_postings(components)
            (avg_comparisons,) = unresolved.agg(avg("rivals")).first()
            if (
                not _SKEW_THRESHOLD_BLOCKS * self._block_rows
                < (avg_comparisons or 0)
                < prev_comparisons / 2
            ):
                break
            random_pairs = self._pairs_with_leaders(
                unresolved, xxhash64(lit(attempt), "node")
            )
            components = self._connect(random_pairs, components)
            prev_comparisons = avg_comparisons
        if avg_comparisons:
            in_largest = expr("component = largest")
            tiles = replicate_into_tiles(
                unresolved, "shingle", self._block_rows, settled=in_largest
            )
            components = self._connect(
                self._pairs_in(tiles, "a.component != b.component"), components
            )
        labelled = with_component_ids(
            self._documents.select("key", "size", "node"), components, "key"
        )
        return labelled.select(
            col("key").alias(self._key), col("size").alias("n_shingles"), "component_id"
        )

    def members(self) -> DataFrame:
        """Return each document's key and ``node``: equal for identical sets, null for empty ones."""
        return self._documents.select(col("key").alias(self._key), "node")

    def links(self) -> DataFrame:
        """Return each linked pair of distinct sets once, as ``one``, ``other`` and ``jaccard``.

        Unlike :meth:`components`, this is quadratic in the size of a near-duplicate cluster.
        """
        postings = self._postings(self._sets, "n_shared", "parity")
        tiles = replicate_into_tiles(postings, "shingle", self._block_rows)
        return self._linked(materialize(self._pairs_in(tiles), "candidates"))

    def _connect(
        self, candidates: DataFrame, components: DataFrame | None = None
    ) -> DataFrame:
        """Merge verified candidates into any existing ``node`` to ``component`` mapping."""
        pairs = materialize(candidates, "candidates")
        if components is not None and pairs.isEmpty():
            return components
        links = self._linked(pairs).select("one", "other")
        edges = links if components is None else links.union(components)
        return materialize(connected_components(edges, "one", "other"), "groups")

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        left = self._segments.toDF("one", "one_size", "fragment", "one_segment")
        right = self._segments.toDF("other", "other_size", "fragment", "other_segment")
        if will_be_broadcast(pairs):
            left = filter_by_keys(left, pairs, ["one"])
        partial_overlap = size(array_intersect("one_segment", "other_segment"))
        return (
            join_lookup(pairs, right, "other", "inner", spread_by="one")
            .join(left, ["one", "fragment"])
            .groupBy("one", "other", expr("one_size + other_size").alias("sizes"))
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(self._suffices(col("overlap"), col("sizes")))
            .selectExpr("one", "other", "overlap / (sizes - overlap) AS jaccard")
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap.cast("long") * (self._whole + self._part) >= total_size * self._part
        )

    @staticmethod
    def _postings(sets: DataFrame, *columns: str) -> DataFrame:
        """Return one row per set and prefix shingle, with the suffix length from there as ``rest``.

        At a pair's first common shingle, the smaller ``rest`` is an upper bound on its overlap.
        """
        exploded = sets.select("*", posexplode("prefix").alias("position", "shingle"))
        return exploded.selectExpr(
            "shingle", "node", "size", "n_shared - position AS rest", *columns
        )

    def _pairs_with_leaders(self, postings: DataFrame, priority: Column) -> DataFrame:
        """Pair each set with its most likely leader. A list's leader has the highest ``priority``."""
        ranking = struct(priority.alias("merit"), "node", "component", "size", "rest")
        leaders = postings.groupBy("shingle").agg(F.max(ranking).alias("leader"))
        max_overlap = least("rest", "leader.rest")
        total_size = expr("size + leader.size")
        return (
            join_lookup(postings, leaders, "shingle", "inner", spread_by="node")
            .filter(
                expr("component != leader.component")
                & self._suffices(max_overlap, total_size)
            )
            .groupBy(col("node").alias("one"))
            .agg(
                F.max(struct(max_overlap / total_size, "leader.node"))["node"].alias(
                    "other"
                )
            )
        )

    def _contested_postings(self, components: DataFrame) -> DataFrame:
        """Return the postings of lists that span multiple components.

        Each row includes its list's ``largest`` component and ``rivals``, the mean number of
        cross-component comparisons per set in that list.
        """
        with_components = self._sets.join(components, "node", "left")
        postings = self._postings(
            with_components, "coalesce(component, node) AS component"
        )
        unresolved_lists = (
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                expr("max(struct(count, component)).component AS largest"),
                expr("sum(count) - sum(pow(count, 2)) / sum(count) AS rivals"),
                expr("count(*) > 1 AS is_divided"),
            )
            .filter("is_divided")
        )
        unresolved = join_lookup(
            postings, unresolved_lists, "shingle", "inner", spread_by="node"
        )
        with_parity = unresolved.join(
            self._sets.select("node", "n_shared", "parity"), "node"
        )
        return materialize(with_parity, "postings")

    def _pairs_in(self, tiles: DataFrame, *conditions: str) -> DataFrame:
        """Return the distinct pairs within tiles whose overlap bounds meet the threshold.

        Each unshared shingle and each differing parity bit implies a shingle in only one of the
        sets. This bound is tight enough to leave few false positives.
        """
        bit_diffs = (
            f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(PARITY_WORDS)
        )
        parity_bound = expr(
            f"(a.n_shared + b.n_shared - ({' + '.join(bit_diffs)})) DIV 2"
        )
        total_size = expr("a.size + b.size")
        join_conditions = [
            expr("a.shingle = b.shingle AND a.low = b.low AND a.high = b.high"),
            expr("a.block < b.block OR a.node < b.node"),
            *map(expr, conditions),
            self._suffices(least("a.rest", "b.rest"), total_size),
            self._suffices(parity_bound, total_size),
        ]
        left = tiles.filter("block = low").alias("a")
        right = tiles.filter("block = high").alias("b")
        return (
            left.join(right, join_conditions)
            .selectExpr(
                "least(a.node, b.node) AS one", "greatest(a.node, b.node) AS other"
            )
            .distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the smallest key in each :class:`JaccardJoin` component.

    All columns are preserved. Keys are matched null-safely. If several rows share a retained key,
    exact duplicates are removed and the remaining rows are all kept.
    """
    components = JaccardJoin(docs, key=key, **options).components()
    retained_keys = components.select(col("component_id").alias("kept")).distinct()
    keyed_rows = docs.select(col(key).alias("key"), struct("*").alias("row"))
    retained_rows = keyed_rows.withColumn("key", struct("key")).join(
        retained_keys.select(struct(col("kept").alias("key")).alias("key")),
        "key",
        "left_semi",
    )
    hashed = retained_rows.withColumn("content", xxhash64(col("row").cast("string")))
    return hashed.dropDuplicates(["key", "content"]).select("row.*")


def _split_into_segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Return one row per set and fragment, with split points that divide the median set evenly."""
    quantiles = [
        percentile_approx(expr(f"shared[int(n_shared * {i / fragments}D)]"), 0.5)
        for i in range(fragments)
    ]
    splits = sorted(
        {split for split in sets.agg(*quantiles).first()[1:] if split is not None}
    )

    def count_below(split: int) -> Column:
        return size(F.filter("shared", lambda rank: rank < split))

    bounds = array(lit(0), *map(count_below, splits), col("n_shared"))
    segments = [
        expr(f"slice(shared, bounds[{start}] + 1, bounds[{end}] - bounds[{start}])")
        for start, end in pairwise(range(len(splits) + 2))
    ]
    exploded = posexplode(array(*segments))
    return sets.withColumn("bounds", bounds).select("node", "size", exploded)
