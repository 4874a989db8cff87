"""Finds groups of stocks whose anomalies repeatedly co-occur.

A slot is a (minute, direction) bucket. Two stocks are linked if they share enough slots, and a group is a
connected component of the resulting graph.

A market-wide shock puts every stock in the same slot, so a naive self-join on slot would be quadratic.
Shared slots are instead counted exactly in two parts:

- Sparse ("quiet") slots have a bounded number of members and are self-joined to generate candidate pairs
  with comparable slot counts. Each pair's shared dense slots are then looked up.
- Dense ("crowded") slots are never expanded into stock pairs. Stocks with the same dense slots and total slot
  count have identical links through those slots, so they form one cohort (the `herd` column). Only cohorts with
  enough dense slots for a link are compared. Spark joins tiles of cohorts that have comparable slot counts and
  a slot in common; each task counts shared slots using bitmaps, and returns link counts and a spanning forest
  rather than pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import MINUTE_MS
from tickwatch.operators import herd_tiles
from tickwatch.operators.episodes import directed_moves
from tickwatch.scale.components import connected_components
from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.scratch import materialize, materialize_if_large
from tickwatch.scale.sizes import get_shuffle_partitions
from tickwatch.scale.timeline import Timeline

# Serialize the module with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(herd_tiles)

# Bounds task memory: each task holds a count for every pair of cohorts from two tiles.
_MAX_TILE_SIZE = 1024


@dataclass(frozen=True)
class LinkRule:
    """Links stocks that share at least `min_shared` slots and have a Jaccard similarity of at least 1 / `one_in`."""

    min_shared: int = 2
    one_in: int = 10

    def holds(self, n_shared: Column) -> Column:
        """Check whether `n_shared` slots link two stocks with slot counts n_slots and other_n_slots."""
        union_size = F.col("n_slots") + F.col("other_n_slots") - n_shared
        return (n_shared >= self.min_shared) & (n_shared * self.one_in >= union_size)

    def is_within_reach(self, max_shared_col: str) -> Column:
        """Check whether a stock could satisfy the rule by sharing at most `max_shared_col` of its n_slots."""
        return (F.col(max_shared_col) >= self.min_shared) & (
            F.col(max_shared_col) * self.one_in >= F.col("n_slots")
        )


def find_co_moving_groups(
    anomalies: DataFrame, rule: LinkRule = LinkRule(), quiet_size: int = 16
) -> DataFrame:
    """Return each stock's slot count, direct link count, group ID (the group's minimum code) and group size.

    Slots with more than `quiet_size` stocks are treated as dense. This threshold only affects performance.
    """
    slots = materialize(_build_slots(anomalies, quiet_size))
    stocks = materialize(_summarize_stocks(slots))
    members = skew_safe_join(slots.filter(F.col("n_members") > 1), stocks, "code")

    bitmaps = materialize(_build_slot_bitmaps(members.filter("crowded")))
    cohort_links = materialize(_find_cohort_links(stocks, bitmaps, rule))
    stock_links = materialize(
        _find_stock_links(members.filter(~F.col("crowded")), bitmaps, rule)
    )

    roots = connected_components(
        _build_spanning_edges(stocks, stock_links, cohort_links)
    ).toDF("code", "root")
    sizes = roots.groupBy(F.col("root").alias("group_code")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = _with_link_counts(stocks, stock_links, cohort_links).join(
        roots, "code", "left"
    )
    grouped = skew_safe_join(
        grouped.withColumn("group_code", F.coalesce("root", "code")),
        sizes,
        "group_code",
        "left",
    )
    return grouped.fillna({"group_size": 1}).select(
        "code", "n_slots", "n_links", "group_code", "group_size"
    )


def _build_slots(anomalies: DataFrame, quiet_size: int) -> DataFrame:
    """Return distinct (code, slot) rows with the slot's n_members and a `crowded` flag for dense slots."""
    slot = F.floor(F.col("time") / MINUTE_MS) * 2 + (F.col("direction") > 0).cast("int")
    slots = materialize_if_large(
        directed_moves(anomalies).select("code", slot.alias("slot")).distinct()
    )
    sizes = slots.groupBy("slot").agg(F.count("*").alias("n_members"))
    return skew_safe_join(slots, sizes, "slot").withColumn(
        "crowded", F.col("n_members") > quiet_size
    )


def _summarize_stocks(slots: DataFrame) -> DataFrame:
    """Return one row per code with n_slots, n_shareable, n_crowded, herd (its cohort's minimum code) and herd_size."""
    # Fingerprint the set of dense slots with a 128-bit digest, computed as two 64-bit hashes.
    digest = [
        F.bit_xor(F.when(F.col("crowded"), F.xxhash64("slot", F.lit(salt))))
        for salt in (0, 1)
    ]
    stocks = slots.groupBy("code").agg(
        F.count("*").alias("n_slots"),
        F.count_if(F.col("n_members") > 1).alias("n_shareable"),
        F.count_if("crowded").alias("n_crowded"),
        F.array(F.count("*"), *digest).alias("profile"),
    )
    cohorts = stocks.groupBy("profile").agg(
        F.min("code").alias("herd"), F.count("*").alias("herd_size")
    )
    return skew_safe_join(stocks, cohorts, "profile").drop("profile")


def _with_other_prefix(df: DataFrame, *keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in keys}
    )


def _build_slot_bitmaps(dense_members: DataFrame) -> DataFrame:
    """Encode each cohort's dense slots as a bitmap, with one row per 64-bit word (index `word`, value `bits`)."""
    return (
        dense_members.filter(F.col("code") == F.col("herd"))
        .groupBy("herd", F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
    )


def _count_common_bits() -> Column:
    return F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))


def _find_cohort_links(
    stocks: DataFrame, bitmaps: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return (herd, partners, other_herd) rows: partial link counts and spanning edges for dense-slot links."""
    cohorts = stocks.filter(
        (F.col("code") == F.col("herd")) & rule.is_within_reach("n_crowded")
    )
    cohorts = materialize(
        Timeline(
            cohorts.withColumn("all", F.lit(0)), ["all"], ["n_slots", "herd"]
        ).numbered("herd_no")
    )
    # Aim for about twice as many tile pairs as shuffle partitions.
    n_tiles = 2 * math.sqrt(get_shuffle_partitions(cohorts.sparkSession))
    tile_size = min(_MAX_TILE_SIZE, int(cohorts.count() / n_tiles) + 1)
    link_tiles = herd_tiles.link_tiles
    min_shared = rule.min_shared
    one_in = rule.one_in

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield link_tiles(batches, tile_size, min_shared, one_in)

    tile_pairs = _tile_meetings(bitmaps.join(cohorts, "herd"), tile_size, rule).groupBy(
        "tile", "other_tile"
    )
    links = materialize(
        tile_pairs.applyInArrow(
            compare_tiles, "herd_no long, partners long, root_no long"
        )
    )
    lookup = cohorts.select("herd_no", "herd")
    joined = skew_safe_join(
        skew_safe_join(links, lookup, "herd_no"),
        lookup.toDF("root_no", "other_herd"),
        "root_no",
    )
    return joined.select("herd", "partners", "other_herd")


def _tile_meetings(bitmaps: DataFrame, tile_size: int, rule: LinkRule) -> DataFrame:
    """Return one row per bitmap word and candidate tile pair, with each tile's cohorts for that word."""
    tile_words = bitmaps.groupBy(
        "word", F.floor(F.col("herd_no") / tile_size).alias("tile")
    ).agg(
        F.collect_list(F.struct("herd_no", "herd_size", "n_slots", "bits")).alias(
            "herds"
        ),
        F.bit_or("bits").alias("bits"),
        F.min("n_slots").alias("n_slots"),
        F.max("n_crowded").alias("n_crowded"),
    )
    tile_words = materialize(tile_words)
    tile_stats = tile_words.drop("herds")
    tile_cohorts = tile_words.select("word", "tile", "herds")
    is_candidate = F.least("n_crowded", "other_n_crowded") * rule.one_in >= F.greatest(
        "n_slots", "other_n_slots"
    )
    return (
        tile_stats.join(_with_other_prefix(tile_stats, "word"), "word")
        .filter(
            (F.col("tile") <= F.col("other_tile"))
            & (_count_common_bits() > 0)
            & is_candidate
        )
        .join(tile_cohorts, ["word", "tile"])
        .join(_with_other_prefix(tile_cohorts, "word"), ["word", "other_tile"])
        .select("tile", "other_tile", "herds", "other_herds")
        .repartition(
            get_shuffle_partitions(tile_words.sparkSession), "tile", "other_tile"
        )
    )


def _find_stock_links(
    sparse_members: DataFrame, bitmaps: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return the distinct (code, other_code) pairs that satisfy the rule only when sparse slots are counted."""
    members = sparse_members.filter(rule.is_within_reach("n_shareable")).select(
        "slot", "code", "herd", "n_slots", "n_crowded"
    )
    # Put the stock with fewer dense slots first, since its bitmap words drive the lookup.
    is_ordered = F.struct("n_crowded", "code") < F.struct(
        "other_n_crowded", "other_code"
    )
    pair_keys = ["code", "herd", "n_slots", "other_code", "other_herd", "other_n_slots"]
    candidates = (
        members.join(_with_other_prefix(members, "slot"), "slot")
        .filter(rule.holds(F.least("n_slots", "other_n_slots")) & is_ordered)
        .groupBy(*pair_keys, "n_crowded")
        .agg(F.count("*").alias("n_quiet"))
        .filter(rule.holds(F.col("n_quiet") + F.col("n_crowded")))
    )
    bitmap_words = bitmaps.select("herd", "word", "bits")
    joined = skew_safe_join(candidates, bitmap_words, "herd", "left")
    joined = skew_safe_join(
        joined, _with_other_prefix(bitmap_words, "word"), ["other_herd", "word"], "left"
    )
    n_shared = F.col("n_shared")
    return (
        joined.groupBy(*pair_keys, "n_crowded", "n_quiet")
        .agg(F.zeroifnull(F.sum(_count_common_bits())).alias("n_shared"))
        .filter(rule.holds(n_shared + F.col("n_quiet")) & ~rule.holds(n_shared))
        .select("code", "other_code")
    )


def _count_cohort_links(cohort_links: DataFrame) -> DataFrame:
    """For each cohort, count the stocks that each of its members is linked to through dense slots."""
    return cohort_links.groupBy("herd").agg(F.sum("partners").alias("n_herd_links"))


def _with_link_counts(
    stocks: DataFrame, stock_links: DataFrame, cohort_links: DataFrame
) -> DataFrame:
    endpoints = stock_links.select(
        F.explode(F.array("code", "other_code")).alias("code")
    )
    link_counts = stocks.join(
        endpoints.groupBy("code").agg(F.count("*").alias("n_own_links")), "code", "left"
    )
    link_counts = skew_safe_join(
        link_counts, _count_cohort_links(cohort_links), "herd", "left"
    )
    return link_counts.withColumn(
        "n_links", F.zeroifnull("n_own_links") + F.zeroifnull("n_herd_links")
    )


def _build_spanning_edges(
    stocks: DataFrame, stock_links: DataFrame, cohort_links: DataFrame
) -> DataFrame:
    """Build a reduced edge list that preserves connectivity. A linked cohort's members connect to its minimum code."""
    cohort_members = skew_safe_join(
        stocks, _count_cohort_links(cohort_links), "herd", "left_semi"
    )
    return stock_links.union(cohort_links.select("herd", "other_herd")).union(
        cohort_members.select("code", "herd")
    )
