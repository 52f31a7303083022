"""Exact Jaccard self-join over word-shingle sets, and near-duplicate clustering built on it.

Identical texts are deduplicated into one set (``shingles``). Sets with overlapping prefixes are
grouped, and each pair of groups that shares a prefix token forms a candidate block (the ``meeting``
column) of only the sets containing such a token. Blocks are split into tiles of bounded size,
which tasks join by set-relation skipping (``set_skipping``). Each set is therefore shuffled once
per tile rather than once per token or per candidate.

Shingles are compared by their 64-bit hashes. There is no cap on candidates or matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    posexplode,
    sha2,
    struct,
    to_json,
    when,
)

from spokehouse.llm.set_skipping import Member, find_similar_members
from spokehouse.llm.shingles import ShingledCorpus, shingle_corpus
from spokehouse.llm.tasks import checkpoint_and_clean_shuffles, map_groups, unpack
from spokehouse.operators.graph import connected_components
from spokehouse.operators.joins import broadcast_if_small, lookup_join

WIDTH = 5
THRESHOLD = 0.8

# Target shingle count per tile side. Each set is weighted as at least 1/1000 of this.
TILE_SHINGLES = 2**19

_ID_BYTES = 16

Matches = Iterator[tuple[int, np.ndarray, np.ndarray]]
MatchReporter = Callable[[pa.RecordBatch, Matches], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    A text with fewer words is a single shingle. A null or wordless text has an empty set and never
    matches. Rows with a null ``doc_id`` and extra columns are ignored. Each text is represented by
    its smallest id; if one id has several texts, their components are merged.
    """

    corpus: ShingledCorpus
    threshold: Fraction
    tile_shingles: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        width: int = WIDTH,
        threshold: float = THRESHOLD,
        tile_shingles: int = TILE_SHINGLES,
    ) -> JaccardJoin:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        return cls(
            shingle_corpus(documents, width, exact_threshold),
            exact_threshold,
            tile_shingles,
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and the ``representative`` id of its text."""
        sets = self.corpus.sets.selectExpr(
            "digest", "doc_id AS first", "size AS n_shingles"
        )
        return lookup_join(self.corpus.members, sets, ["digest"], "inner").selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles > 0, first, doc_id) AS representative",
        )

    def pairs(self) -> DataFrame:
        """Return each linked pair of representatives once, as ``a`` < ``b`` with ``similarity``."""
        assignments = _cross_product_tiles(self._meetings(self._groups()))
        return self._compare(
            assignments, _emit_links, "a bigint, b bigint, similarity double"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches.

        Exact duplicates are counted. Tiles emit one partial sum per set, so pairs are never
        materialised, even for a large cluster of near-duplicates.
        """
        members = self.corpus.members
        sets = self.corpus.sets
        copy_counts = checkpoint_and_clean_shuffles(
            members.groupBy("digest").agg(F.count("*").alias("copies"))
        )
        sets = sets.join(copy_counts, "digest")
        join_with_counts = replace(self, corpus=ShingledCorpus(members, sets))
        assignments = _cross_product_tiles(self._meetings(self._groups()))
        near_counts = join_with_counts._compare(
            assignments, _emit_link_counts, "digest binary, n_links bigint"
        )
        exact_counts = sets.selectExpr("digest", "if(size > 0, copies - 1, 0)")
        totals = (
            near_counts.union(exact_counts)
            .groupBy("digest")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return lookup_join(members, totals, ["digest"], "inner").select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest reachable id).

        Tiles emit a spanning forest instead of all links. Oversized blocks are first joined in a
        linear number of tiles, so the sets connected by that pass need not be compared again.
        """
        groups = self._groups()
        blocks = self._meetings(groups)
        initial_roots = None
        if not blocks.filter("index_parts > 2 AND probe_parts > 2").isEmpty():
            oversized_blocks = blocks.filter("index_parts > 1 OR probe_parts > 1")
            initial_roots = connected_components(
                self._forest(_binary_tree_tiles(oversized_blocks))
            )
            blocks = self._meetings(self._settle(groups, initial_roots))
        forest = self._forest(_cross_product_tiles(blocks))
        roots = connected_components(
            forest if initial_roots is None else forest.union(initial_roots)
        )
        return lookup_join(
            self.membership(), roots, {"representative": "node"}
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(root, representative) AS component_id"
        )

    def _sets(self) -> DataFrame:
        """Return the candidate sets. The smaller set of a pair needs only ``indexed`` tokens."""
        min_overlap = 2 * self.threshold / (1 + self.threshold)
        max_unmatched_sql = f"(size * {min_overlap.denominator - min_overlap.numerator}) DIV {min_overlap.denominator}"
        index_prefix_len = expr(f"greatest({max_unmatched_sql} + 1 - unshared, 0)")
        weight = greatest("size", lit(self.tile_shingles // 1000))
        candidates = self.corpus.sets.filter("prefix IS NOT NULL")
        return candidates.withColumns({"indexed": index_prefix_len, "weight": weight})

    def _groups(self) -> DataFrame:
        """Group sets by the smallest id indexed under any of their prefix tokens."""
        entries = self._sets().select(
            "doc_id", "weight", "indexed", _explode_prefix_tokens()
        )
        token_min_ids = (
            entries.groupBy("token")
            .agg(
                expr("min(if(place < indexed, doc_id, NULL)) AS head"),
                F.count("*").alias("n"),
            )
            .filter("head IS NOT NULL AND n > 1")
        )
        group = struct(F.min("head").alias("anchor"), lit(False).alias("settled"))
        by_document = lookup_join(entries, token_min_ids, ["token"], "inner").groupBy(
            "doc_id"
        )
        return checkpoint_and_clean_shuffles(
            by_document.agg(F.max("weight").alias("weight"), group.alias("group"))
        )

    def _settle(self, groups: DataFrame, roots: DataFrame) -> DataFrame:
        """Move each large component in ``roots`` to its own ``settled`` (already connected) group."""
        with_roots = lookup_join(groups, roots, {"doc_id": "node"})
        with_roots = with_roots.withColumn("root", coalesce("root", "doc_id"))
        component_weights = with_roots.groupBy("root").agg(
            F.sum("weight").alias("total")
        )
        component_group = struct(
            col("root").alias("anchor"), lit(True).alias("settled")
        )
        group = when(col("total") > self.tile_shingles, component_group).otherwise(
            col("group")
        )
        regrouped = lookup_join(with_roots, component_weights, ["root"], "inner")
        return checkpoint_and_clean_shuffles(
            regrouped.select("doc_id", "weight", group.alias("group"))
        )

    def _meetings(self, groups: DataFrame) -> DataFrame:
        """Return each block's index-side and probe-side sets, with each side's partition count."""
        sets = self._sets().select("doc_id", "indexed", "prefix")
        roles = explode(expr("if(place < indexed, array(true, false), array(true))"))
        entries = (
            lookup_join(sets, groups, ["doc_id"], "inner")
            .select("doc_id", "weight", "group", "indexed", _explode_prefix_tokens())
            .select("doc_id", "weight", "group", "token", roles.alias("probes"))
        )
        other_side = entries.selectExpr(
            "token", "NOT probes AS probes", "group AS other"
        ).distinct()
        needs_comparison = expr("NOT group.settled OR group != other")
        block_id = expr("if(probes, xxhash64(other, group), xxhash64(group, other))")
        joined = lookup_join(
            entries, other_side, ["token", "probes"], "inner", also=needs_comparison
        )
        block_members = joined.select(
            "doc_id", "weight", "probes", block_id.alias("meeting")
        )
        block_members = checkpoint_and_clean_shuffles(block_members.distinct())

        def count_partitions(side: Column) -> Column:
            return ceil(F.sum(when(side, col("weight"))) / self.tile_shingles)

        block_sizes = block_members.groupBy("meeting").agg(
            count_partitions(~col("probes")).alias("index_parts"),
            count_partitions(col("probes")).alias("probe_parts"),
        )
        return checkpoint_and_clean_shuffles(
            lookup_join(block_members, block_sizes, ["meeting"], "inner")
        )

    def _forest(self, assignments: DataFrame) -> DataFrame:
        return self._compare(assignments, _emit_spanning_edges, "a bigint, b bigint")

    def _compare(
        self, assignments: DataFrame, reporter: MatchReporter, schema: str
    ) -> DataFrame:
        threshold = self.threshold

        def join_tiles(
            batch: pa.RecordBatch, tiles: list[slice]
        ) -> Iterator[pa.RecordBatch]:
            members = _members_from_batch(batch)
            for tile in tiles:
                yield from reporter(
                    batch[tile], find_similar_members(members[tile], threshold)
                )

        roles = assignments.groupBy("doc_id", "tile").agg(
            bool_or("probes").alias("probes"), bool_and("probes").alias("only_probes")
        )
        tiled_sets = lookup_join(roles, self._sets(), ["doc_id"], "inner")
        tiled_sets = tiled_sets.withColumn(
            "indexed", expr("if(only_probes, 0, indexed)")
        )
        return map_groups(
            tiled_sets, "tile", join_tiles, schema, order=["size", "doc_id"]
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Rows with the same id and text are deduplicated to the one whose JSON form sorts first.
    Rows with a null id are always kept.
    """
    components = JaccardJoin.of(documents, width, threshold).components()
    is_root = bool_and(col("doc_id") == col("component_id")).alias("leads")
    id_stats = components.groupBy("doc_id").agg(is_root, F.count("*").alias("n"))
    duplicate_ids = checkpoint_and_clean_shuffles(id_stats.filter("NOT leads OR n > 1"))
    n_duplicate_ids, n_repeated_roots = duplicate_ids.agg(
        F.count("*"), count_if("leads")
    ).first()

    def filter_by_ids(ids: DataFrame, count: int, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"), count * _ID_BYTES)
        return documents.join(ids, "doc_id", how).to(documents.schema)

    unique_docs = filter_by_ids(duplicate_ids, n_duplicate_ids, "left_anti")
    if not n_repeated_roots:
        return unique_docs
    return unique_docs.union(
        _deduplicate_documents(
            filter_by_ids(duplicate_ids.filter("leads"), n_repeated_roots, "left_semi")
        )
    )


def _deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by id and text with an aggregate, so each task shuffles one row per document."""
    keyed = documents.select("doc_id", sha2("text", 256), struct("*"))
    by_document = keyed.toDF("doc_id", "digest", "row").groupBy("doc_id", "digest")
    return by_document.agg(min_by("row", to_json("row")).alias("row")).select("row.*")


def _explode_prefix_tokens() -> Column:
    return posexplode("prefix").alias("place", "token")


def _cross_product_tiles(blocks: DataFrame) -> DataFrame:
    """Assign sets to tiles that pair every index partition of a block with every probe partition."""
    own_partition = (
        "pmod(xxhash64(doc_id), if(probes, probe_parts, index_parts)) AS own"
    )
    other_partitions = (
        "explode(sequence(0, if(probes, index_parts, probe_parts) - 1)) AS other"
    )
    tile = "if(probes, xxhash64(meeting, other, own), xxhash64(meeting, own, other)) AS tile"
    return blocks.selectExpr("*", own_partition, other_partitions).selectExpr(
        "doc_id", "probes", tile
    )


def _binary_tree_tiles(blocks: DataFrame) -> DataFrame:
    """Assign each set to one tile, and probe-side sets also to its parent in a binary tree."""
    own_partition = "pmod(xxhash64(doc_id), greatest(index_parts, probe_parts)) AS own"
    partitions = "explode(if(probes, array(own, own DIV 2), array(own))) AS part"
    assignments = blocks.selectExpr("*", own_partition).selectExpr("*", partitions)
    return assignments.selectExpr("doc_id", "probes", "xxhash64(meeting, part) AS tile")


def _members_from_batch(batch: pa.RecordBatch) -> list[Member]:
    shingles, offsets = unpack(batch["shingles"], np.uint64)
    prefix_ends = np.cumsum(batch["prefix"].value_lengths().to_numpy())
    columns = (
        np.split(shingles, offsets[1:-1]),
        batch["unshared"].to_pylist(),
        np.split(batch["prefix"].flatten().to_numpy(), prefix_ends[:-1]),
        batch["indexed"].to_pylist(),
        batch["probes"].to_pylist(),
    )
    return [Member(*values) for values in zip(*columns)]


def _emit_links(tile: pa.RecordBatch, found: Matches) -> Iterator[pa.RecordBatch]:
    ids = tile["doc_id"].to_numpy()
    for probe_idx, matches, similarity in found:
        low = np.minimum(ids[matches], ids[probe_idx])
        high = np.maximum(ids[matches], ids[probe_idx])
        yield pa.record_batch({"a": low, "b": high, "similarity": similarity}).filter(
            low < high
        )


def _emit_link_counts(tile: pa.RecordBatch, found: Matches) -> Iterator[pa.RecordBatch]:
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    for probe_idx, matches, _ in found:
        link_counts[probe_idx] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[probe_idx]
    yield pa.record_batch({"digest": tile["digest"], "n_links": link_counts}).filter(
        link_counts > 0
    )


def _emit_spanning_edges(
    tile: pa.RecordBatch, found: Matches
) -> Iterator[pa.RecordBatch]:
    ids = tile["doc_id"].to_numpy()
    roots = ids.copy()
    for probe_idx, matches, _ in found:
        roots_to_merge = np.append(roots[matches], roots[probe_idx])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    if (is_non_root := roots != ids).any():
        yield pa.record_batch({"a": roots[is_non_root], "b": ids[is_non_root]})
