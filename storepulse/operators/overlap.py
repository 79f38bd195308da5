"""Exact search for items that share at least two members, without all-pairs joins on large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName
from storepulse.functions.numbers import zero_if_null
from storepulse.operators.dedupe import top_n_per_group
from storepulse.operators.graphs import build_star_edges
from storepulse.operators.joins import lookup
from storepulse.operators.ordering import with_row_number
from storepulse.scratch import materialize, materialize_with_metrics

MIN_SHARED_MEMBERS = 2

# Members in more sets than this are frequent ("broad" in column names). Affects the join strategy, never the result.
MAX_RARE_MEMBER_FREQUENCY = 128

_BLOCK_SIZE = 128
_PAIR_COLUMNS = ["item", "other_item"]


def _prefix_for_self_join(df: DataFrame, *shared: str) -> DataFrame:
    """Prefix all columns except the `shared` join keys with `other_`, for the right side of a self-join."""
    return df.toDF(
        *(name if name in shared else f"other_{name}" for name in df.columns)
    )


def find_most_similar_sets(
    memberships: DataFrame,
    count: int,
    max_rare_frequency: int = MAX_RARE_MEMBER_FREQUENCY,
) -> DataFrame:
    """Find the top `count` matches for each `item` by Jaccard similarity of their `member` sets.

    Returns `item`, `place`, `other_item`, `shared` and `similarity`. Only items that share at least two members
    qualify; ties are broken by larger overlap, then by smaller item id.

    Rare members are expanded into all pairs of their items. Frequent members are not, as they may be in nearly
    every set. The initial candidates give each item a similarity lower bound, and `pairs_above_floor` adds the
    pairs that could reach it through frequent members alone.
    """
    memberships = materialize(memberships.select("item", "member").distinct())
    sizes = memberships.groupBy("item").agg(F.count("*").alias("size"))
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("reach"))
    frequent_members, metrics = materialize_with_metrics(
        frequencies.filter(F.col("reach") > max_rare_frequency), members=F.count("*")
    )
    if not metrics["members"]:
        return _select_top_matches(
            _count_rare_member_overlaps(memberships), sizes, count
        )

    member_ranks = with_row_number(
        frequent_members, [F.desc("reach"), "member"], "rank"
    )
    ranked = materialize(
        lookup(memberships, member_ranks, "member", "inner").select("item", "rank")
    )
    profiles = materialize(_build_item_profiles(ranked).join(sizes, "item"))
    rare_overlaps = _count_rare_member_overlaps(
        lookup(memberships, frequent_members, "member", "left_anti")
    )
    seed_pairs = _add_frequent_member_overlaps(
        _deduplicate_pairs(
            rare_overlaps.union(_find_signature_neighbors(profiles, count))
        ),
        ranked,
        profiles,
    )
    top_matches = materialize(_select_top_matches(seed_pairs, sizes, count))
    floors = top_matches.filter(F.col("place") == count).select(
        "item", F.col("similarity").alias("floor")
    )
    candidates = _deduplicate_pairs(
        pairs_above_floor(ranked, profiles, floors, count).withColumn(
            "shared", F.lit(0)
        )
    )
    # Rare members are not counted here: a pair that shares any is already in `top_matches` or ranked below them.
    combined_pairs = _add_frequent_member_overlaps(candidates, ranked, profiles).union(
        top_matches.select(*_PAIR_COLUMNS, "shared")
    )
    return _select_top_matches(_deduplicate_pairs(combined_pairs), sizes, count)


def pairs_above_floor(
    ranked: DataFrame, profiles: DataFrame, floors: DataFrame, count: int
) -> DataFrame:
    """Return candidate pairs whose frequent members alone could give `item` a similarity of at least its `floor`.

    A pair is matched on its rarest shared member, so the `remaining` member count is an upper bound on its overlap.
    The items' 64-bit signatures tighten that bound (Sandes et al., "Bitmap Filter", 2020). Each member's items are
    sorted by signature into blocks, and an item probes only the blocks that their statistics cannot prune. Blocks
    are spread across all partitions, so no member is a hot key. Among items with identical frequent members, only
    the smallest sets can be top matches.
    """
    num_partitions = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    remaining = F.row_number().over(Window.partitionBy("item").orderBy("rank"))
    postings = ranked.withColumn("remaining", remaining).filter(
        F.col("remaining") >= MIN_SHARED_MEMBERS
    )
    smallest_sets = top_n_per_group(
        profiles, ["profile"], ["size", "item"], count + 1
    ).drop("place")
    index_entries = with_row_number(
        lookup(postings, smallest_sets, "item", "inner"),
        ["rank", "signature", "size", "item"],
        "block",
    )
    index_entries = materialize(
        _prefix_for_self_join(
            index_entries.withColumn("block", F.floor(F.col("block") / _BLOCK_SIZE)),
            "rank",
            "block",
        )
    )
    block_stats = index_entries.groupBy("rank", "block").agg(
        F.bit_or("other_signature").alias("any_has"),
        F.bit_and("other_signature").alias("all_have"),
        F.max("other_remaining").alias("most_remaining"),
        F.min("other_size").alias("least_size"),
        F.min(F.col("other_size") - F.col("other_broad")).alias("least_narrow"),
    )

    def can_reach_floor(
        any_bits_col: str,
        all_bits_col: str,
        other_remaining_col: str,
        other_size_col: str,
        other_rare_count: Column,
    ) -> Column:
        signature = F.col("signature")
        size = F.col("size")
        missing_bits = F.bit_count(signature.bitwiseAND(F.bitwise_not(any_bits_col)))
        extra_bits = F.bit_count(
            F.bitwise_not(signature).bitwiseAND(F.col(all_bits_col))
        )
        max_overlap = F.least(
            "remaining", other_remaining_col, F.col("broad") - missing_bits
        )
        min_union_size = size + F.greatest(
            other_rare_count + extra_bits, F.col(other_size_col) - max_overlap
        )
        return (max_overlap >= MIN_SHARED_MEMBERS) & (
            max_overlap / min_union_size >= F.col("floor")
        )

    probes = lookup(
        postings, profiles.join(floors, "item", "left").fillna(0.0, "floor"), "item"
    )
    probes = probes.filter(F.col("remaining") / F.col("size") >= F.col("floor"))
    block_stats = materialize(
        block_stats.withColumn("shelf", F.floor(F.col("block") / _BLOCK_SIZE))
    )
    probes = lookup(
        probes, block_stats.select("rank", "shelf").distinct(), "rank", "inner"
    )
    # Spark sizes partitions by their input, which is small here. Explicit counts stop it from coalescing them.
    candidate_blocks = probes.repartition(num_partitions, "rank", "shelf").join(
        block_stats, ["rank", "shelf"]
    )
    candidate_blocks = candidate_blocks.filter(
        can_reach_floor(
            "any_has", "all_have", "most_remaining", "least_size", F.col("least_narrow")
        )
    )
    pairs = candidate_blocks.repartition(num_partitions, "rank", "block").join(
        index_entries, ["rank", "block"]
    )
    rare_count = F.col("other_size") - F.col("other_broad")
    is_candidate = can_reach_floor(
        "other_signature",
        "other_signature",
        "other_remaining",
        "other_size",
        rare_count,
    )
    return pairs.filter(is_candidate & (F.col("item") != F.col("other_item"))).select(
        *_PAIR_COLUMNS
    )


def _count_rare_member_overlaps(memberships: DataFrame) -> DataFrame:
    return (
        memberships.groupBy("member")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select(F.posexplode("items").alias("before", "item"), "items")
        .select(
            "item", F.explode(F.slice("items", 1, F.col("before"))).alias("other_item")
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    pair_key = F.least(*_PAIR_COLUMNS).alias("item"), F.greatest(*_PAIR_COLUMNS).alias(
        "other_item"
    )
    return pairs.groupBy(*pair_key).agg(F.max("shared").alias("shared"))


def _select_top_matches(pairs: DataFrame, sizes: DataFrame, count: int) -> DataFrame:
    """Return the top `count` matches per item. `pairs` must contain each pair in one direction only."""
    with_sizes = lookup(
        lookup(pairs.filter(F.col("shared") >= MIN_SHARED_MEMBERS), sizes, "item"),
        _prefix_for_self_join(sizes),
        "other_item",
    )
    similarity = F.col("shared") / (
        F.col("size") + F.col("other_size") - F.col("shared")
    )
    reversed_pair = F.struct(
        F.col("other_item").alias("item"), F.col("item").alias("other_item")
    )
    symmetric_pairs = with_sizes.select(
        F.inline(F.array(F.struct(*_PAIR_COLUMNS), reversed_pair)),
        "shared",
        similarity.alias("similarity"),
    )
    ranked = top_n_per_group(
        symmetric_pairs,
        ["item"],
        [F.desc("similarity"), F.desc("shared"), "other_item"],
        count,
    )
    return ranked.select("item", "place", "other_item", "shared", "similarity")


def _rank_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(rank % 64))")


def _build_item_profiles(ranked: DataFrame) -> DataFrame:
    """Summarize each item's frequent members: count (`broad`), `signature`, `rarest` rank and 128-bit `profile` hash."""
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "rank")).alias(half)
        for half in ("high", "low")
    )
    return ranked.groupBy("item").agg(
        F.count("*").alias("broad"),
        F.bit_or(_rank_bitmask()).alias("signature"),
        F.max("rank").alias("rarest"),
        F.struct(*hash_halves).alias("profile"),
    )


def _find_signature_neighbors(profiles: DataFrame, count: int) -> DataFrame:
    """Pair each item with a few neighbors in signature order. Used only to raise its similarity lower bound."""

    def find_neighbors(*order_by: ColumnOrName) -> DataFrame:
        partitioned = profiles.repartitionByRange(*order_by, "size", "item").withColumn(
            "range", F.spark_partition_id()
        )
        lookahead_window = (
            Window.partitionBy("range")
            .orderBy(*order_by, "size", "item")
            .rowsBetween(1, count + 1)
        )
        with_neighbors = partitioned.withColumn(
            "others", F.collect_list("item").over(lookahead_window)
        )
        return with_neighbors.select("item", F.explode("others"), F.lit(0))

    return find_neighbors("rarest", "signature").union(
        find_neighbors(F.reverse(F.bin("signature")))
    )


def _add_frequent_member_overlaps(
    pairs: DataFrame, ranked: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add each pair's frequent-member overlap to `shared`, probing with the 64-bit bitmaps of the item that has fewer."""
    word_index = F.floor(F.col("rank") / 64).alias("word")
    bitmaps = ranked.groupBy("item", word_index).agg(
        F.bit_or(_rank_bitmask()).alias("bits")
    )
    frequent_counts = profiles.select("item", "broad")
    item_has_fewer = zero_if_null("broad") <= zero_if_null("other_broad")
    oriented_pairs = lookup(
        lookup(pairs, frequent_counts, "item"),
        _prefix_for_self_join(frequent_counts),
        "other_item",
    ).select(
        *(
            F.when(item_has_fewer, F.col(left)).otherwise(F.col(right)).alias(left)
            for left, right in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
        ),
        "shared",
    )
    with_bitmaps = lookup(
        lookup(oriented_pairs, bitmaps, "item"),
        _prefix_for_self_join(bitmaps, "word"),
        ["other_item", "word"],
    )
    frequent_overlap = zero_if_null(
        F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits"))))
    )
    return with_bitmaps.groupBy(*_PAIR_COLUMNS).agg(
        (F.max("shared") + frequent_overlap).alias("shared")
    )


def build_co_occurrence_edges(visits: DataFrame) -> DataFrame:
    """Build edges that connect any two `person`s who share an occasion (`place`, `day`) at two different places.

    Two such persons and their two occasions form a 4-cycle. Each cycle is enumerated only from its highest-degree
    vertex towards lower-degree ones (Wang et al., "Vertex Priority Based Butterfly Counting", 2019), so no join
    fans out over a high-degree occasion or person. Persons who share the same two occasions are linked by star
    edges, which gives the same connected components as linking all pairs.
    """
    visits = materialize(visits.select("person", "place", "day").distinct())
    person_degrees = (
        visits.groupBy("person")
        .agg(F.count("*").alias("outings"))
        .filter(F.col("outings") > 1)
    )
    occasion_degrees = (
        visits.groupBy("place", "day")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    # Both structs sort by degree, then by identifier.
    visits = materialize(
        lookup(
            lookup(visits, person_degrees, "person", "inner"),
            occasion_degrees,
            ["place", "day"],
            "inner",
        ).select(
            F.struct("outings", F.col("person").alias("name")).alias("person"),
            F.struct("crowd", "place", "day").alias("occasion"),
        )
    )
    person_has_priority = F.col("person.outings") >= F.col("occasion.crowd")

    person_edges = (
        visits.filter(person_has_priority)
        .join(_prefix_for_self_join(visits, "occasion"), "occasion")
        .filter(F.col("other_person") < F.col("person"))
        .groupBy(
            F.col("person.name").alias("node"),
            F.col("other_person.name").alias("parent"),
        )
        .agg(
            (F.min("occasion.place") != F.max("occasion.place")).alias(
                "met_at_two_places"
            )
        )
        .filter("met_at_two_places")
        .select("node", "parent")
    )
    occasion_pairs = (
        visits.filter(~person_has_priority)
        .join(_prefix_for_self_join(visits, "person"), "person")
        .filter(F.col("other_occasion") < F.col("occasion"))
        .filter(F.col("other_occasion.place") != F.col("occasion.place"))
        .select("occasion", "other_occasion", "person.name")
    )
    return person_edges.union(
        build_star_edges(occasion_pairs, ["occasion", "other_occasion"], "name")
    )
