"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

Shingles are ordered globally, rarest first. Two sets that meet the similarity threshold share at least two shingles
in their prefixes under that order, so the problem reduces to a size-aware set overlap join (Deng et al. 2018):
small sets join on every two-element subset of their prefix, large sets scan the posting lists of single shingles,
and the size boundary between them is chosen to minimize the estimated cost. Candidate pairs are then verified
against the full sets.

Duplicate clusters are never expanded into all pairs. Identical sets are deduplicated before the join. Each set on a
long posting list is first compared with that list's centre, and the join skips pairs those matches already connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetcast.llm.components import connected_components
from fleetcast.llm.frames import (
    broadcast_model,
    iter_text_slices,
    unique_column_name,
    to_utf8_bytes,
)
from fleetcast.llm.hot_keys import salted_join
from fleetcast.llm.shingles import shingle_set
from fleetcast.operators.partitioning import broadcast_if_small, disable_broadcast
from fleetcast.session import materialize, materialize_with_count

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Size in bytes of the frequency table that determines shingle order, independent of corpus size.
FREQUENCY_SLOTS = 1 << 22
# A shingle counted at least 2 ** COMMON_FREQUENCY_LEVEL times is assumed to be shared, to avoid grouping its postings.
COMMON_FREQUENCY_LEVEL = 6
LONG_POSTING_LIST_SIZE = 8
POSTING_BLOCK_SIZE = 256
# Approximate number of candidate pairs a task verifies for any one document.
VERIFICATION_BLOCK_SIZE = 2048
# Approximate cost of shuffling one signature, relative to scanning one posting list entry.
SIGNATURE_COST = 20

_ELIGIBLE_FILTER = "doc_id IS NOT NULL AND size > 0"
_SHINGLES_TYPE = pa.list_(pa.int64())
_SET_SUMMARY_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "prefix": _SHINGLES_TYPE,
        "rare": pa.int32(),
    }
)


def _estimate_frequency_levels(docs: DataFrame, shingle_size: int) -> np.ndarray:
    """Estimate, for each hash slot, the log2 of the number of sets containing the slot's most frequent shingle.

    Tasks only count shingles that repeat within an input slice. This is safe because any order gives the same matches.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            shingles = np.sort(
                np.concatenate(
                    [
                        shingle_set(text, shingle_size)
                        for text in set(to_utf8_bytes(texts))
                    ]
                )
            )
            repeated_shingles, counts = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )
            yield pa.record_batch({"shingle": repeated_shingles, "sets": counts + 1})

    partial_counts = docs.select("text").mapInArrow(
        count_repeated_shingles, "shingle long, sets long"
    )
    slot_levels = (
        partial_counts.groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
        .groupBy(F.pmod("shingle", FREQUENCY_SLOTS).cast("int").alias("slot"))
        .agg(F.log2(F.max("sets")).cast("byte").alias("level"))
        .toArrow()
    )
    levels = np.zeros(FREQUENCY_SLOTS, np.int8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return levels


def _summarize_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return each row's shingle set ``size``, ``digest``, ``prefix`` and number of ``rare`` shingles in the prefix."""
    if not 50 < threshold_pct <= 100:
        raise ValueError(
            "percent must be above 50, so that different sets which link share two shingles"
        )
    broadcast_levels = broadcast_model(
        docs.sparkSession, _estimate_frequency_levels(docs, shingle_size)
    )

    def summarize_text(text: bytes) -> tuple:
        shingles = shingle_set(text, shingle_size)
        levels = broadcast_levels.value[shingles & (FREQUENCY_SLOTS - 1)]
        prefix_indices = np.argsort(levels, kind="stable")[
            : len(shingles) * (100 - threshold_pct) // 100 + 2
        ]
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            shingles[prefix_indices],
            np.count_nonzero(levels[prefix_indices] < COMMON_FREQUENCY_LEVEL),
        )

    @F.arrow_udf("size long, digest binary, prefix array<long>, rare int")
    def summarize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                summarize_text(text)
                for row_slice in iter_text_slices(texts)
                for text in to_utf8_bytes(texts[row_slice])
            ],
            _SET_SUMMARY_TYPE,
        )

    return materialize(
        docs.select("doc_id", summarize_texts("text").alias("set")).select(
            "doc_id", "set.*"
        )
    )


def _build_shared_postings(sets: DataFrame) -> DataFrame:
    """Return ``shingle, id, size, place`` postings for each distinct set's prefix, dropping unshared rare shingles."""
    grouped_sets = sets.groupBy("digest", "size", "rare")
    distinct_sets = grouped_sets.agg(
        F.min("doc_id").alias("id"), F.first("prefix").alias("prefix")
    )
    postings = distinct_sets.select(
        "id", "size", "rare", F.posexplode("prefix").alias("place", "shingle")
    )
    postings = postings.withColumn("common", F.col("place") >= F.col("rare")).drop(
        "rare"
    )
    set_count = F.count("*").over(
        Window.partitionBy("shingle", F.when(F.col("common"), F.col("id")))
    )
    return materialize(
        postings.withColumn("holders", set_count)
        .filter("common OR holders > 1")
        .drop("common", "holders")
    )


def _verify_pairs(
    pairs: DataFrame, docs: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return the ``one, other`` pairs that meet the threshold. Only candidate documents are re-shingled and shuffled."""

    @F.arrow_udf("array<long>")
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text, shingle_size) for text in to_utf8_bytes(texts)],
            _SHINGLES_TYPE,
        )

    pairs, num_pairs = materialize_with_count(pairs)
    candidate_ids = broadcast_if_small(
        pairs.select(F.explode(F.array("one", "other")).alias("doc_id")).distinct(),
        2 * num_pairs,
    )
    sets = materialize(
        docs.join(candidate_ids, "doc_id", "left_semi").select(
            "doc_id", compute_shingle_sets("text").alias("set")
        )
    )

    pairs_with_sets = pairs
    for side, other_side in ("one", "other"), ("other", "one"):
        side_sets = disable_broadcast(sets.toDF(side, f"{side}_set"))
        pair_counts = pairs.groupBy(side).count()
        pairs_with_sets = salted_join(
            pairs_with_sets,
            side_sets,
            pair_counts,
            other_side,
            part_rows=VERIFICATION_BLOCK_SIZE,
        )
    overlap = F.size(F.array_intersect("one_set", "other_set"))
    min_overlap = _required_overlap(
        F.size("one_set").cast("long"), F.size("other_set"), threshold_pct
    )
    return pairs_with_sets.filter(overlap >= min_overlap).select("one", "other")


def _required_overlap(size: Column, other_size: Column, threshold_pct: int) -> Column:
    return F.ceil(threshold_pct * (size + other_size) / (100 + threshold_pct))


def _passes_positional_filter(a: Column, b: Column, threshold_pct: int) -> Column:
    """Check whether two sets can match, given their sizes and the positions of their first or second shared shingle."""
    max_overlap = F.least(
        a.size - F.greatest(a.place - 1, F.lit(0)),
        b.size - F.greatest(b.place - 1, F.lit(0)),
    )
    return max_overlap >= _required_overlap(a.size, b.size, threshold_pct)


def _is_in_index_prefix(position: Column, threshold_pct: int) -> Column:
    """Check whether a position allows a match with an equal-sized set. A pair's smaller set always joins at one."""
    posting = F.struct("size", position.alias("place"))
    return _passes_positional_filter(posting, posting, threshold_pct)


def _pair_with_list_centres(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each set on a long posting list with the list's centre, the set whose prefix has the shingle earliest."""
    posting = F.struct("place", "id", "size")
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.min(posting).alias("centre")
    )
    centres = materialize(list_stats.filter(F.col("length") > LONG_POSTING_LIST_SIZE))
    pairs = salted_join(postings, centres, centres.select("shingle", "length"), "id")
    pairs = pairs.filter(
        (F.col("id") != F.col("centre.id"))
        & _passes_positional_filter(posting, F.col("centre"), threshold_pct)
    )
    return pairs.select("id", "centre.id").toDF("one", "other").distinct()


def _get_unresolved_prefixes(
    postings: DataFrame, components: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return each set's ``entries`` on the posting lists that still span multiple components.

    In any cross-component pair, at least one set is outside the list's largest component, so only those sets ``probe``
    the list. ``length`` is the number of sets on the list, and ``early`` counts those with the shingle in their index
    prefix.
    """
    labelled_postings = postings.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    unresolved_lists = materialize(
        labelled_postings.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("sets"),
            F.count_if(_is_in_index_prefix(F.col("place"), threshold_pct)).alias(
                "early"
            ),
        )
        .groupBy("shingle")
        .agg(F.sum("sets"), F.sum("early"), F.max(F.struct("sets", "component")))
        .toDF("shingle", "length", "early", "largest")
        .filter("length > largest.sets")
    )
    is_outside_largest = F.col("component") != F.col("largest.component")
    entry = F.struct(
        "place", "shingle", "length", "early", is_outside_largest.alias("probe")
    )
    return materialize(
        salted_join(
            labelled_postings,
            unresolved_lists,
            unresolved_lists.select("shingle", "length"),
            "id",
        )
        .groupBy("id", "size", "component")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .filter(F.size("entries") > 1)
    )


def choose_size_boundary(prefixes: DataFrame, threshold_pct: int) -> int:
    """Return the lowest-cost size boundary. Sets up to this size enumerate subsets; larger sets scan posting lists."""

    def add_scan_cost(acc: Column, entry: Column) -> Column:
        scan_length = F.when(
            _is_in_index_prefix(entry.place, threshold_pct), entry.length
        ).otherwise(entry.early)
        return acc + F.when(entry.probe, scan_length).otherwise(0)

    num_entries = F.size("entries").cast("double")
    scan_cost = F.aggregate("entries", F.lit(0.0), add_scan_cost)
    cost_saving = (
        SIGNATURE_COST * num_entries
        + scan_cost
        - SIGNATURE_COST * num_entries * (num_entries - 1) / 2
    )
    savings_by_size_bucket = prefixes.groupBy(F.floor(4 * F.log2("size"))).agg(
        F.max("size"), F.sum(cost_saving)
    )
    sizes, savings = zip(
        (0, 0.0), *sorted(row[1:] for row in savings_by_size_bucket.collect())
    )
    return sizes[np.cumsum(savings).argmax()]


def _build_signatures(
    prefixes: DataFrame, boundary: int, threshold_pct: int
) -> DataFrame:
    """Build two-shingle signatures for small sets, and single-shingle ones for sets that are or may match a large set."""
    first_entry, size = F.col("first"), F.col("size")

    def build_signature(key: Column, last_entry: Column, weight: int) -> Column:
        length = F.least(first_entry.length, last_entry.length)
        fields = {
            "key": key,
            "place": last_entry.place,
            "length": length,
            "early": last_entry.early,
            "weight": F.lit(weight),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    single_signature = F.filter(
        F.array(build_signature(first_entry.shingle, first_entry, 1)),
        lambda _: 100 * size > threshold_pct * boundary,
    )
    later_entries = F.slice("seconds", F.col("index") + 2, F.col("shared"))
    subset_signatures = F.transform(
        later_entries,
        lambda entry: build_signature(
            F.xxhash64(first_entry.shingle, entry.shingle), entry, 2
        ),
    )
    return prefixes.select(
        "id",
        "size",
        "component",
        F.size("entries").alias("shared"),
        F.when(size <= boundary, F.col("entries"))
        .otherwise(F.array())
        .alias("seconds"),
        F.posexplode("entries").alias("index", "first"),
    ).select(
        "id",
        size,
        "component",
        "shared",
        "first.probe",
        F.inline(F.concat(single_signature, subset_signatures)),
    )


def _generate_candidate_pairs(
    signatures: DataFrame, boundary: int, threshold_pct: int
) -> DataFrame:
    """Return cross-component pairs that share at least two prefix shingles passing the positional filter.

    Long posting lists are split into blocks so that no task gets a whole list, with the early (index prefix) entries in
    the first blocks. Late entries probe only those blocks, so pages that share a template but have some unique text
    are never paired, regardless of how many there are.
    """
    is_early = _is_in_index_prefix(F.col("place"), threshold_pct)
    id_hash = F.xxhash64("id")
    num_early_blocks = F.ceil(F.least("early", "length") / POSTING_BLOCK_SIZE)
    num_late_blocks = F.floor(F.col("length") / POSTING_BLOCK_SIZE)
    late_block = F.when(
        num_late_blocks > 0, num_early_blocks + F.pmod(id_hash, num_late_blocks)
    ).otherwise(0)
    assigned_block = F.when(is_early, F.pmod(id_hash, num_early_blocks)).otherwise(
        late_block
    )
    probe_blocks = F.explode(
        F.sequence(
            F.lit(0),
            num_early_blocks + F.when(is_early, num_late_blocks).otherwise(0) - 1,
        )
    )

    joinable_signatures = signatures.filter("early > 0")
    entry = F.struct("id", "size", "component", "shared", "probe", "place", "weight")
    probe_side = joinable_signatures.filter("probe").select(
        "key", probe_blocks.alias("block"), entry.alias("a")
    )
    index_side = joinable_signatures.select(
        "key", assigned_block.alias("block"), entry.alias("b")
    )

    a, b = F.col("a"), F.col("b")
    min_overlap = _required_overlap(a.size, b.size, threshold_pct)
    larger_size = F.greatest(a.size, b.size)
    is_new_pair = (
        (a.component != b.component)
        & (~b.probe | (a.id < b.id))
        & ((a.weight == 2) | (larger_size > boundary))
    )
    passes_count_filter = (
        F.least(a.shared, b.shared)
        >= min_overlap - F.ceil(threshold_pct * larger_size / 100) + 2
    )
    return (
        probe_side.join(disable_broadcast(index_side), ["key", "block"])
        .filter(
            is_new_pair
            & _passes_positional_filter(a, b, threshold_pct)
            & passes_count_filter
        )
        .groupBy(
            F.greatest(a.id, b.id).alias("one"), F.least(a.id, b.id).alias("other")
        )
        .agg(F.sum(a.weight).alias("overlap"))
        .filter("overlap >= 2")
        .drop("overlap")
    )


def _size_aware_join(
    postings: DataFrame, components: DataFrame, threshold_pct: int, boundary: int | None
) -> DataFrame:
    prefixes = _get_unresolved_prefixes(postings, components, threshold_pct)
    boundary = (
        choose_size_boundary(prefixes, threshold_pct) if boundary is None else boundary
    )
    return _generate_candidate_pairs(
        _build_signatures(prefixes, boundary, threshold_pct), boundary, threshold_pct
    )


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with a duplicate shingle set, along with ``first``, the smallest id that has that set."""
    duplicate_groups = sets.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    duplicate_groups = materialize(duplicate_groups.filter("rows > 1"))
    members = salted_join(
        sets.select("digest", "doc_id"),
        duplicate_groups,
        duplicate_groups.select("digest", "rows"),
        "doc_id",
    )
    return members.select("doc_id", "first").filter("doc_id > first")


def jaccard_similarity_join(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets (``one``, ``other``) and the duplicate sets (``doc_id``, ``first``).

    Each set is identified by its smallest document id. Rows are handled as in ``jaccard_components``. Prefer that
    function when near-duplicate clusters are large, since the number of pairs is quadratic in cluster size.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = _summarize_shingle_sets(docs, shingle_size, threshold_pct).filter(
        _ELIGIBLE_FILTER
    )
    empty_components = docs.sparkSession.createDataFrame([], "id long, component long")
    candidates = _size_aware_join(
        _build_shared_postings(sets), empty_components, threshold_pct, None
    )
    return _verify_pairs(
        candidates, docs, shingle_size, threshold_pct
    ).distinct(), _find_duplicate_sets(sets)


def jaccard_components(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) for each row.

    Two documents match when their sets of ``shingle_size``-word shingles, hashed to 64 bits, have a Jaccard similarity
    of at least ``threshold_pct`` percent. A shorter text is a single shingle. Null or blank text has no shingles and
    never matches. Rows with a null id are excluded from matching and get a null component. Rows that share an id are
    versions of one document, which matches anything that any version matches. Other columns are dropped. ``boundary``
    overrides the cost-based size boundary and does not affect the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    summaries = _summarize_shingle_sets(docs, shingle_size, threshold_pct)
    sets = summaries.filter(_ELIGIBLE_FILTER)
    postings = _build_shared_postings(sets)
    initial_components = connected_components(
        _verify_pairs(
            _pair_with_list_centres(postings, threshold_pct),
            docs,
            shingle_size,
            threshold_pct,
        )
    )
    edges = _verify_pairs(
        _size_aware_join(postings, initial_components, threshold_pct, boundary),
        docs,
        shingle_size,
        threshold_pct,
    )
    components = connected_components(
        edges.union(initial_components).union(_find_duplicate_sets(sets))
    ).toDF("doc_id", "component_id")
    return summaries.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Deduplicate ``docs``, keeping rows unchanged if their id is null or the smallest in their connected component."""
    join_key = unique_column_name(docs, "duplicate")
    duplicate_ids = (
        jaccard_components(docs, shingle_size, threshold_pct)
        .filter("component_id < doc_id")
        .select(F.col("doc_id").alias(join_key))
    )
    return docs.join(
        broadcast_if_small(*materialize_with_count(duplicate_ids)),
        F.col("doc_id") == F.col(join_key),
        "left_anti",
    )
