"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must share a *token*: a shingle in the prefix of each.
Tokens unique to one document are dropped up front, which leaves most documents with none. The remaining documents are
grouped by prefix and size. Pairs of groups that share a token are filtered by size and token position. The remaining
pairs are expanded into member pairs, which are filtered by signature before being verified on their full sets.

Near-duplicates in a cluster share their tokens and would generate a quadratic number of pairs. To avoid this, the
first pass tests at most two edges per member, to pivots of its tokens. The second pass verifies all remaining
candidates that span different components. The result is still exact, since an edge within a component cannot change it.

Text is never shuffled. Per-document data is partitioned by region and fetched by the task that reads the document.
"""

import logging
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lagledger.functions.numbers import divide_truncated
from lagledger.llm.batches import Batches, map_batches, sanitize_text
from lagledger.llm.postings import (
    CANDIDATES_SCHEMA,
    meets_jaccard_threshold,
    generate_cross_side_pairs,
    generate_pivot_pairs,
)
from lagledger.llm.regions import (
    RegionPartitioner,
    ensure_parquet_backed,
    get_row_location,
    write_by_region,
)
from lagledger.llm.shingle_counts import ShingleCounts, quantize_counts
from lagledger.llm.shingles import build_shingle_sets
from lagledger.operators.graphs import connected_components
from lagledger.operators.lookups import lookup
from lagledger.sinks.scratch import materialize, materialize_with_total

logger = logging.getLogger(__name__)

# A token is hot if it occurs in more than CROWD documents. Its pairs are split into tiles of TILE_GROUPS groups a side.
CROWD, TILE_GROUPS = 1024, 512
# Large groups are split into parts of this many members.
MEMBERS_PER_PART = 32
# Candidates are verified in buckets of roughly this many shingles in total.
SHINGLES_PER_LOT = 2_000_000

_TILE_KEYS = ["token", "tile_row", "tile_column"]
_PROFILE_SCHEMA = "row long, doc_id long, size long, set_digest binary, signature array<long>, prefix array<long>, n_quiet long"


def find_near_duplicate_components(
    documents: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least ``min_percent`` percent.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
    sequences of ``shingle_words`` words; a shorter text forms a single shingle. Shingles are compared by 64-bit hash.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component, for every input row.
    Null, empty and blank texts have an empty set and match nothing. Every row counts as a document, including
    duplicates and rows with a null id; a component with only null ids has a null ``component_id``. Empty input returns
    no rows. The input is scanned several times, so it is materialized first unless read directly from Parquet.
    """
    canonical_df = _PrefixJoin(
        ensure_parquet_backed(documents), col("text"), shingle_words, min_percent
    ).keepers()
    return canonical_df.select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return one row with the smallest id from each near-duplicate component, with all its columns.

    Rows with no words match nothing and rows with a null id cannot be identified, so both are always kept. Empty input
    returns no rows.
    """
    stored = ensure_parquet_backed(documents)
    join = _PrefixJoin(
        stored, when(col("doc_id").isNotNull(), col("text")), shingle_words, min_percent
    )
    duplicates = write_by_region(
        join.keepers().filter(col("row") != col("keeper.row")).select("row"), "row"
    )
    regions = join.regions

    @arrow_udf("boolean")
    def is_duplicate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fetch_duplicates = lru_cache(1)(duplicates.fetch)
        for locations in batches:
            for region, _, row_ids in regions.numbered(locations):
                yield pa.array(
                    np.isin(
                        row_ids,
                        to_drop["row"] if (to_drop := fetch_duplicates(region)) else [],
                    )
                )

    return stored.filter(~is_duplicate(get_row_location(stored)))


class _PrefixJoin:
    """A single run of the prefix join. Each distinct shingle set is a ``member``, identified by its first row id."""

    def __init__(
        self, stored: DataFrame, text: Column, shingle_words: int, min_percent: int
    ):
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )
        self.regions = RegionPartitioner(stored)
        self._width = shingle_words
        self._percent = min_percent
        texts = stored.select(
            get_row_location(stored), col("doc_id").cast("long"), sanitize_text(text)
        )
        self._texts = texts.toDF("place", "doc_id", "text")

    def keepers(self) -> DataFrame:
        """Return each document's ``row``, ``doc_id``, ``size`` and ``keeper``, its component's canonical row and id."""
        profiles = self._profiles()
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row")
        profiles = profiles.withColumn("keeper", sort_key)
        has_tokens = col("set_digest").isNotNull()
        sets = self._linked(*_deduplicate_sets(profiles.filter(has_tokens)))

        by_component = materialize(
            sets.groupBy("component").agg(F.min("keeper").alias("keeper"))
        )
        by_set = materialize(
            lookup(sets.select("set_digest", "component"), by_component, ["component"])
        )
        columns = ["row", "doc_id", "size", "keeper"]
        resolved_df = lookup(
            profiles.filter(has_tokens).select(*columns[:3], "set_digest"),
            by_set,
            ["set_digest"],
        )
        return (
            profiles.filter(~has_tokens)
            .select(columns)
            .union(resolved_df.select(columns))
        )

    def _profiles(self) -> DataFrame:
        """Compute each document's set ``size`` and any ``prefix`` tokens; the first ``n_quiet`` tokens are not hot."""
        regions = self.regions
        width = self._width
        percent = self._percent
        max_cold_level = quantize_counts(CROWD)
        counts = ShingleCounts(self._texts, regions, width)

        def build_profiles(batches: Batches) -> Batches:
            fetch_counts = lru_cache(1)(counts.fetch)
            for region, chunk in regions.steps(batches):
                sets = build_shingle_sets(chunk["text"], width)
                levels = fetch_counts(region).levels_of(sets.hashes)
                prefix_lengths = (sets.sizes * (100 - percent) // 100 + 1).clip(
                    max=sets.sizes
                )
                n_unique = sets.count(levels == 0)
                has_tokens = n_unique < prefix_lengths
                eligible = sets.filter(has_tokens)
                eligible_levels = levels[np.repeat(has_tokens, sets.sizes)]
                features = {
                    "set_digest": eligible.digests(),
                    "signature": eligible.signatures(),
                    "prefix": eligible.by_rarity(
                        eligible_levels,
                        n_unique[has_tokens],
                        prefix_lengths[has_tokens],
                    ).as_lists(),
                    "n_quiet": eligible.count(
                        (eligible_levels > 0) & (eligible_levels <= max_cold_level)
                    ),
                }
                features = pa.record_batch(features).take(
                    pa.array(np.cumsum(has_tokens) - 1, mask=~has_tokens)
                )
                columns = [chunk["row"], chunk["doc_id"], sets.sizes, *features.columns]
                yield pa.record_batch(
                    columns, ["row", "doc_id", "size", *features.column_names]
                )

        return materialize(map_batches(self._texts, build_profiles, _PROFILE_SCHEMA))

    def _linked(self, sets: DataFrame, n_hot_sets: int) -> DataFrame:
        """Run both passes and label each set with its connected ``component``."""
        edges = self._verified(
            self._first_candidates(self._postings(sets.withColumn("component", lit(0))))
        )
        labelled_sets = _assign_components(sets, edges)
        new_edges = self._verified(
            self._candidates_across_components(
                self._postings(labelled_sets), n_hot_sets > 0
            )
        )
        if new_edges is None:
            return labelled_sets
        known_edges = labelled_sets.filter(col("member") != col("component")).select(
            "member", "component"
        )
        return _assign_components(sets, new_edges.union(known_edges))

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Build the inverted index: one row per token and group, with groups split by ``part`` and ``component``."""
        members = sort_array(collect_list(struct("member", "signature"))).alias(
            "members"
        )
        groups = sets.groupBy("size", "prefix", "part", "component").agg(
            members, F.min("n_quiet").alias("n_quiet")
        )
        n_unique = (
            divide_truncated(col("size") * (100 - self._percent), 100)
            + 1
            - size("prefix")
        )
        return groups.select("*", posexplode("prefix").alias("place", "token")).select(
            "token",
            "size",
            (n_unique + col("place")).alias("position"),
            get("prefix", col("place") - 1).alias("previous"),
            (col("place") >= col("n_quiet")).alias("crowded"),
            "component",
            "members",
        )

    def _first_candidates(self, postings: DataFrame) -> DataFrame:
        """Pair each member with up to two pivots of its most frequent tokens: the best one and an arbitrary one.

        A token's postings are spread pseudorandomly over as many batches as needed, each with its own pivot. The
        distribution differs per token, so the second edge connects those pivots.
        """
        percent = self._percent
        sort_keys = ["token", _posting_hash()]
        pairs = map_batches(
            postings.drop("previous", "crowded", "component")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys),
            lambda batches: (generate_pivot_pairs(batch, percent) for batch in batches),
            f"{CANDIDATES_SCHEMA}, position long, crowd long",
        )
        rarity = -floor(log2("crowd"))
        tiebreakers = (col("position"), xxhash64("one", "other"))
        choices = (
            F.min(
                struct(rarity.alias("scarcity"), key.alias("tie"), "one", "both_sizes")
            )
            for key in tiebreakers
        )
        pivots = array_distinct(
            array(*(choice.dropFields("scarcity", "tie") for choice in choices))
        )
        return (
            pairs.groupBy("other")
            .agg(pivots.alias("pivots"))
            .select("other", inline("pivots"))
        )

    def _candidates_across_components(
        self, postings: DataFrame, has_hot_tokens: bool
    ) -> DataFrame:
        """Return all member pairs that share a token, belong to different components and pass the filters."""
        percent = self._percent
        zero = lit(0).cast("long")
        single_tile = {"tile_row": zero, "tile_column": zero, "side": col("component")}
        tiles = postings.filter(~col("crowded")).withColumns(single_tile)
        if has_hot_tokens:
            tiles = tiles.union(
                self._in_tiles(materialize(postings.filter("crowded"))).select(
                    tiles.columns
                )
            )
        sorted_df = tiles.repartition(
            _get_num_partitions(tiles), *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS, "side")
        pairs = map_batches(
            sorted_df,
            lambda batches: generate_cross_side_pairs(batches, _TILE_KEYS, percent),
            CANDIDATES_SCHEMA,
        )
        return pairs.withColumns(
            {"one": least("one", "other"), "other": greatest("one", "other")}
        ).distinct()

    def _in_tiles(self, postings: DataFrame) -> DataFrame:
        """Split hot tokens' postings into tiles, with *probe* postings on one side and all eligible ones on the other.

        Any pair of groups that must be compared includes one outside the component of the token's pivot, and one that
        does not share the pivot's previous token. The smaller of these two subsets is used as the probe side.
        """
        pivot = F.min(struct("position", "component", "previous"))
        tokens = postings.groupBy("token").agg(
            pivot.alias("pivot"), F.min("size").alias("least_size")
        )
        can_match = meets_jaccard_threshold(
            col("size") - col("position"),
            col("size") + col("least_size"),
            self._percent,
        )
        component_differs = col("component") != col("pivot.component")
        previous_differs = ~(col("previous") == col("pivot.previous")).eqNullSafe(True)

        by_token = (
            lookup(postings, materialize(tokens), ["token"])
            .filter(can_match)
            .groupBy(tokens.columns)
        )
        grids = by_token.agg(
            (count_if(component_differs) <= count_if(previous_differs)).alias(
                "by_component"
            ),
            ceil(
                least(count_if(component_differs), count_if(previous_differs))
                / TILE_GROUPS
            ).alias("tile_row"),
            ceil(count("*") / TILE_GROUPS).alias("tile_column"),
        )
        eligible_df = lookup(
            postings, materialize(grids.filter(col("tile_row") > 0)), ["token"]
        ).filter(can_match)

        def assign_tiles(
            rows: DataFrame, side: int, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            salted_df = rows.withColumns(
                {"side": lit(side), hash_axis: pmod(_posting_hash(), hash_axis)}
            )
            return salted_df.withColumn(
                replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
            )

        probe_df = eligible_df.filter(
            when(col("by_component"), component_differs).otherwise(previous_differs)
        )
        return assign_tiles(probe_df, 0, "tile_row", "tile_column").union(
            assign_tiles(eligible_df, 1, "tile_column", "tile_row")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame | None:
        """Return the candidate pairs whose full sets meet the Jaccard threshold, or ``None`` if there are none.

        Each set is sent once to every bucket that needs it.
        """
        percent = self._percent

        def verify_pairs(pairs: pa.Table, sets: pa.Table) -> pa.Table:
            shingles = {
                member: hashes.values.to_numpy()
                for member, hashes in zip(sets["member"].to_pylist(), sets["set"])
            }
            id_pairs = zip(pairs["one"].to_pylist(), pairs["other"].to_pylist())
            overlaps = [
                len(np.intersect1d(shingles[left], shingles[right], assume_unique=True))
                for left, right in id_pairs
            ]
            is_match = meets_jaccard_threshold(
                np.array(overlaps), pairs["both_sizes"].to_numpy(), percent
            )
            return pairs.select(["one", "other"]).filter(is_match)

        pairs, n_shingles = materialize_with_total(candidates, F.sum("both_sizes"))
        logger.info("verifying candidates with %d shingles in all", n_shingles)
        if not n_shingles:
            return None
        n_buckets = n_shingles // SHINGLES_PER_LOT + 1
        pairs = pairs.withColumn("lot", pmod(xxhash64("one", "other"), lit(n_buckets)))
        sets = self._sets_of(
            pairs.select("lot", explode(array("one", "other")).alias("member"))
        )
        edges = (
            pairs.groupBy("lot")
            .cogroup(sets.groupBy("lot"))
            .applyInArrow(verify_pairs, "one long, other long")
        )
        edges, n_edges = materialize_with_total(edges, count("*"))
        return edges if n_edges else None

    def _sets_of(self, requests: DataFrame) -> DataFrame:
        """Add the shingle ``set`` to each distinct ``lot`` and ``member``, re-shingling only the requested texts."""
        regions = self.regions
        width = self._width
        stored_requests = write_by_region(requests, "member")

        def build_requested_sets(batches: Batches) -> Batches:
            fetch_requests = lru_cache(1)(stored_requests.fetch)
            for region, chunk in regions.steps(batches):
                if (region_requests := fetch_requests(region)) and (
                    docs := chunk.filter(
                        pc.is_in(chunk["row"], region_requests["member"])
                    )
                ):
                    sets = build_shingle_sets(docs["text"], width)
                    batch_size = SHINGLES_PER_LOT // (8 * sets.sizes.max()) + 1
                    for batch in region_requests.filter(
                        pc.is_in(region_requests["member"], docs["row"])
                    ).to_batches(batch_size):
                        indices = pc.index_in(batch["member"], docs["row"])
                        yield batch.append_column("set", sets.as_lists().take(indices))

        return map_batches(
            self._texts.select("place", "text"),
            build_requested_sets,
            "lot long, member long, set array<long>",
        )


def _deduplicate_sets(profiles: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per distinct shingle set, and the number of sets with a hot token.

    Each row includes the ``member`` id, its smallest ``keeper`` and its ``part`` within the group.
    """
    first = F.min(
        struct(col("row").alias("member"), "size", "signature", "prefix", "n_quiet")
    ).alias("first")
    sets = profiles.groupBy("set_digest").agg(first, F.min("keeper").alias("keeper"))
    sort_keys = ["size", xxhash64("prefix"), "member"]
    sorted_df = (
        sets.select("set_digest", "keeper", "first.*")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    parts = sorted_df.withColumn(
        "part", divide_truncated(monotonically_increasing_id(), MEMBERS_PER_PART)
    )
    return materialize_with_total(parts, count_if(size("prefix") > col("n_quiet")))


def _assign_components(sets: DataFrame, edges: DataFrame | None) -> DataFrame:
    """Add each member's connected ``component``. A member with no edges forms its own component."""
    if edges is None:
        return sets.withColumn("component", col("member"))
    labels = connected_components(edges).toDF("member", "component").hint("merge")
    return materialize(
        sets.join(labels, "member", "left").withColumn(
            "component", coalesce("component", "member")
        )
    )


def _posting_hash() -> Column:
    """Hash each posting by token and first member, giving a pseudorandom value that differs per token."""
    return xxhash64("token", col("members")[0]["member"])


def _get_num_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Spark would size partitions by bytes, so a stage whose cost depends on its number of pairs needs a fixed count.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
