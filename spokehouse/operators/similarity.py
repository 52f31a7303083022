"""Match strings in the same block within edit distance 1, without pairwise comparison.

Both public functions take rows with a unique ``id``, a ``block`` and a non-empty ``text``.

Identical strings are first deduplicated into one spelling. Two spellings differ by a substitution
if and only if deleting the same position from both gives the same string, and by an insertion
if and only if a deletion from one gives the other. Equi-joins on these deletion variants therefore
produce no false positives, and the cost scales with the output size regardless of block size.

Spark's size estimates ignore the fan-out from strings to variants, so variants are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import lookup_join
from spokehouse.storage.scratch import materialize

# Sentinel position for the variant with no character deleted.
_NO_DELETION_POSITION = 0

_VARIANT_KEY = ["block", "position", "rest"]


def find_one_edit_pairs(df: DataFrame) -> DataFrame:
    """Find all id pairs ``a`` < ``b`` in the same ``block`` with an ``edit_distance`` of 0 or 1."""
    spellings = _get_distinct_spellings(df)
    variants = _find_shared_deletion_variants(spellings)
    left_df, right_df = (variants.withColumnRenamed("spelling", side) for side in "ab")
    substitutions = (
        left_df.join(right_df, _VARIANT_KEY).filter("a < b").select("a", "b", "block")
    )
    fuzzy_matches = substitutions.unionByName(
        _find_insertion_pairs(variants)
    ).withColumn("edit_distance", lit(1))
    exact_matches = spellings.filter("copies > 1").select(
        *(col("spelling").alias(side) for side in "ab"),
        "block",
        lit(0).alias("edit_distance"),
    )

    id_mapping = _map_ids_to_spellings(df, spellings)
    pairs = fuzzy_matches.unionByName(exact_matches)
    for side in "ab":
        ids = id_mapping.withColumnRenamed("id", f"id_{side}")
        pairs = lookup_join(pairs.hint("merge"), ids, {side: "spelling"}, "inner")
    return pairs.filter("edit_distance = 1 OR id_a < id_b").select(
        least("id_a", "id_b").alias("a"),
        greatest("id_a", "id_b").alias("b"),
        "block",
        "edit_distance",
    )


def find_one_edit_links(df: DataFrame) -> DataFrame:
    """Find edges (``a``, ``b``) with the same connected components as :func:`find_one_edit_pairs`.

    Ids that all match each other are linked to the smallest one, so the edge count stays linear.
    """
    spellings = _get_distinct_spellings(df)
    variants = _find_shared_deletion_variants(spellings)
    representatives = variants.groupBy(*_VARIANT_KEY).agg(
        F.min("spelling").alias("hub")
    )
    substitutions = (
        variants.join(representatives, _VARIANT_KEY)
        .select("spelling", "hub")
        .toDF("a", "b")
    )
    exact_matches = _map_ids_to_spellings(df, spellings).toDF("a", "b")
    return union_all(
        [exact_matches, substitutions, _find_insertion_pairs(variants).drop("block")]
    ).filter("a != b")


def _get_distinct_spellings(df: DataFrame) -> DataFrame:
    """Deduplicate the strings in each block, identifying each ``spelling`` by its smallest id."""
    grouped = df.groupBy("block", "text")
    return materialize(
        grouped.agg(F.min("id").alias("spelling"), count("*").alias("copies"))
    )


def _map_ids_to_spellings(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``spelling``, which is the id itself if the string occurs once."""
    joined_df = lookup_join(df, spellings.filter("copies > 1"), ["block", "text"])
    return joined_df.select("id", coalesce("spelling", "id").alias("spelling"))


def _find_shared_deletion_variants(spellings: DataFrame) -> DataFrame:
    """Find the deletion variants that multiple spellings may share.

    ``rest`` is the string with the character at ``position`` deleted. Nearly all variants are
    unique and are filtered out by hash, so only a few strings are ever shuffled; downstream
    joins compare those exactly.
    """
    position = col("position")
    shortened_text = overlay("text", lit(""), position, 1)
    variant = (
        when(position == _NO_DELETION_POSITION, col("text"))
        .otherwise(shortened_text)
        .alias("rest")
    )
    positions = explode(sequence(lit(_NO_DELETION_POSITION), length("text")))
    hashes = spellings.withColumn("position", positions).select(
        "spelling", position, xxhash64("block", variant).alias("hash")
    )
    hash_groups = hashes.groupBy("hash").agg(
        (F.min("spelling") < F.max("spelling")).alias("shared")
    )
    candidates = hashes.join(
        hash_groups.filter("shared").hint("merge"), "hash", "left_semi"
    )
    candidates_with_text = candidates.hint("merge").join(spellings, "spelling")
    return materialize(
        candidates_with_text.select("spelling", "block", position, variant)
    ).hint("merge")


def _find_insertion_pairs(variants: DataFrame) -> DataFrame:
    """Find the spelling pairs where deleting one character from ``a`` gives ``b``."""
    is_original = col("position") == _NO_DELETION_POSITION
    deletions = variants.filter(~is_original).select(
        col("spelling").alias("a"), "block", "rest"
    )
    originals = variants.filter(is_original).select(
        col("spelling").alias("b"), "block", "rest"
    )
    return (
        deletions.join(originals, ["block", "rest"])
        .select("a", "b", "block")
        .distinct()
    )
