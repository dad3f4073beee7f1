"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Candidate pairs are pruned by prefix filtering: under any global ordering of shingles, similar sets
have overlapping prefixes. A pair is verified only if it passes the filter under three orderings
(see Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013):

1. Ascending hash. This ordering needs no statistics, so it is also used to prefilter the whole
   corpus down to the texts that could have a match.
2. Ascending frequency. These prefixes exclude boilerplate and define the buckets used to generate
   candidate pairs.
3. Descending hash.

Buckets are not expanded into all pairs. Each iteration compares a few probe texts with the rest of
their bucket and skips pairs that are already connected, so a group of near duplicates costs about
one comparison per member. All pairs in a bucket are verified, tile by tile, only when link counts
are requested.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.components import connected_components, with_component
from halfstar.llm.frames import (
    WORD_PATTERN,
    attach,
    digest,
    distinct_texts,
    per_text_udf,
    utf8,
    with_struct_fields,
)
from halfstar.llm.hashing import window_hashes, word_hashes
from halfstar.operators.joins import lookup, lookup_each
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# Hash-ordered prefixes are extended beyond the minimum by one in this many shingles, and the
# required overlap grows equally. This stops a common line or two from making a text a candidate.
EXTRA_PREFIX = 20

# Factor by which the number of probes per unresolved bucket grows on each iteration.
PROBE_GROWTH = 64

# Approximate number of texts on each side of a tile, the block of pairs handled by one task.
TILE_TEXTS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for linking two texts.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than `words` words has
    one shingle, and a text with no words has none. Shingles are compared by 64-bit hash.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} needs at least one word and 1 to 100 percent")

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum number of shingles a set must share with any match."""
        return f"int((bigint({size}) * {self.percent} + 99) div 100)"

    def least_prefix_overlap(self, size: str) -> str:
        """Return SQL for the minimum hash-ordered prefix overlap with an equal or larger set."""
        return f"(1 + ({self.least_overlap(size)} - 1) div {EXTRA_PREFIX})"

    def prefix_length(self, size: int) -> int:
        """Return the hash-ordered prefix length for a set of `size` shingles."""
        overlap = -(-size * self.percent // 100)
        return size - overlap + 1 + (overlap - 1) // EXTRA_PREFIX

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether two sets with this overlap meet the threshold."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({size} + {other_size})"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `component_size` based on `doc_id` and the full `text`.

    `component_id` is the smallest `doc_id` in the row's connected component, including its own,
    and is null only if all of those ids are null. Null texts and texts with no words are never
    linked. Duplicate rows count as copies of each other, and sharing a `doc_id` does not link
    different texts. Empty input returns no rows.

    `count_links` also adds `n_links`, the number of other directly linked rows, including exact
    duplicates. This is quadratic in the number of distinct texts in a near-duplicate group.
    """
    link_columns = {"n_links": F.coalesce("n_links", F.lit(0))} if count_links else {}
    return attach(
        docs,
        digest(utf8()),
        _grouped_texts(docs, similarity, count_links),
        n_shingles=F.coalesce("size", F.lit(0)).cast("long"),
        component_id=F.coalesce("component_id", "row.doc_id"),
        component_size=F.coalesce("component_size", F.lit(1)),
        **link_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group found by `near_duplicate_groups`.

    Null ids sort last, and ties are broken by row content. Rows with no words are always kept.
    Only the rows tied to be a group's representative are sorted.
    """
    grouped = _grouped_texts(docs, similarity)
    duplicates = materialize(
        grouped.filter("component_size > 1").select("digest", "component_id", "leads")
    )
    drop_materialized(grouped)
    rows = docs.select(F.struct("*").alias("row"), digest(utf8()).alias("digest"))
    annotated = lookup(rows, duplicates, "digest")
    tied = annotated.filter("leads AND row.doc_id <=> component_id")
    tiebreak_window = Window.partitionBy("digest").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    representatives = tied.withColumn(
        "copy", F.row_number().over(tiebreak_window)
    ).filter("copy = 1")
    return (
        annotated.filter("leads IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _grouped_texts(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool = False
) -> DataFrame:
    """Return the shingle count, component and representative flag per distinct text with words."""
    texts = distinct_texts(docs, F.min("doc_id").alias("first_id"))
    prefixes = materialize(
        _with_shingles(texts, similarity, whole=False).filter("size > 0")
    )
    candidate_ids = _filter_candidate_texts(prefixes, similarity)
    candidate_texts = texts.select("text_id", "text").join(
        candidate_ids.hint("merge"), "text_id", "semi"
    )
    sets = materialize(_with_shingles(candidate_texts, similarity, whole=True))
    drop_materialized(texts, candidate_ids)

    members = with_component(
        prefixes.drop("shingles"), _components(sets, similarity), "text_id"
    )
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    groups = materialize(
        members.groupBy("component").agg(
            F.min("first_id").alias("component_id"),
            F.sum("copies").alias("component_size"),
            F.min_by("text_id", sort_key).alias("leader"),
        )
    )
    columns = (
        "digest",
        "size",
        "component_id",
        "component_size",
        "text_id = leader AS leads",
    )
    rows = lookup(members, groups, "component").selectExpr(*columns)
    link_counts = None
    if count_links:
        link_counts = _link_counts(prefixes, sets, similarity)
        rows = rows.join(link_counts.hint("merge"), "digest")
    grouped = materialize(rows)
    drop_materialized(prefixes, sets, groups, link_counts)
    return grouped


def _link_counts(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `n_links` per text. Each text probes as its own component, so no pair is skipped."""
    postings = _rare_prefixes(sets, similarity)
    buckets = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    n_tiles = F.ceil(F.col("count") / TILE_TEXTS)
    members = lookup(postings, buckets, "shingle", "inner").withColumns(
        {
            "component": F.col("text_id"),
            "probes": F.lit(True),
            "n_rows": n_tiles,
            "n_columns": n_tiles,
        }
    )
    candidates = materialize(_candidate_pairs(members, similarity))
    links = materialize(_links(candidates, sets, similarity))
    drop_materialized(postings, buckets, candidates)

    edges = links.union(links.select("b_group", "a_group")).toDF("text_id", "partner")
    weighted = lookup(
        edges, texts.selectExpr("text_id AS partner", "copies"), "partner", "inner"
    )
    neighbour_counts = weighted.groupBy("text_id").agg(F.sum("copies").alias("others"))
    joined = texts.join(neighbour_counts.hint("merge"), "text_id", "left")
    counts = materialize(
        joined.selectExpr("digest", "copies - 1 + coalesce(others, 0) AS n_links")
    )
    drop_materialized(links)
    return counts


def _with_shingles(
    texts: DataFrame, similarity: SimilarityConfig, whole: bool
) -> DataFrame:
    """Replace `text` with its shingle count (`size`), `prefix` length and sorted `shingles`.

    Unless `whole` is set, `shingles` contains only the prefix.
    """
    return_type = "struct<size: int, prefix: int, shingles: array<long>>"
    fields = per_text_udf(partial(_shingle_set, similarity, whole), return_type)("text")
    return with_struct_fields(texts, fields, ["size", "prefix", "shingles"]).drop(
        "text"
    )


def _shingle_set(
    similarity: SimilarityConfig, whole: bool, text: bytes
) -> tuple[int, int, np.ndarray]:
    words = word_hashes(text.lower().split())
    hashes = window_hashes(words, max(1, min(similarity.words, len(words)))).view(
        np.int64
    )
    hashes.sort()
    shingles = np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
    prefix_length = similarity.prefix_length(len(shingles))
    return len(shingles), prefix_length, shingles if whole else shingles[:prefix_length]


def _filter_candidate_texts(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of texts whose prefix overlaps enough with the union of all other prefixes."""
    postings = prefixes.select("text_id", F.explode("shingles").alias("shingle"))
    shared = materialize(
        postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    counts = lookup(postings, shared, "shingle", "semi").groupBy("text_id").count()
    min_overlap = similarity.least_prefix_overlap(similarity.least_overlap("size"))
    counts_with_size = counts.join(
        prefixes.select("text_id", "size").hint("merge"), "text_id"
    )
    candidate_ids = materialize(
        counts_with_size.filter(f"count >= {min_overlap}").select("text_id")
    )
    drop_materialized(shared)
    return candidate_ids


def _rare_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return postings for the shared shingles in each set's rarest-first prefix.

    `rest` is the suffix length starting at this shingle, an upper bound on the overlap of two sets
    with no earlier shingle in common. `oddness` is the ratio of a text's total shingles to its
    shared shingles, so it is low when most of them also occur in other texts.
    """
    postings = sets.select("text_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    text_window = Window.partitionBy("text_id")
    suffix_length = F.row_number().over(
        text_window.orderBy(F.desc("count"), F.desc(F.xxhash64("shingle")))
    )
    ranked = lookup(postings, frequencies, "shingle", "inner").withColumn(
        "rest", suffix_length
    )
    prefixes = ranked.filter(f"rest >= {similarity.least_overlap('size')}").drop(
        "count"
    )
    result = materialize(
        prefixes.withColumn("oddness", F.col("size") / F.max("rest").over(text_window))
    )
    drop_materialized(frequencies)
    return result


def _components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the connected components of the similarity graph.

    A text is removed from a bucket once it has been compared with the rest of that bucket.
    """
    materialized = _rare_prefixes(sets, similarity)
    postings = materialized.withColumn("component", F.col("text_id"))
    components = sets.sparkSession.range(0).selectExpr("id AS node", "id AS component")
    probe_quota = 0
    while True:
        buckets, metrics = materialize_with_metrics(
            _unresolved_buckets(postings), most="max(outsiders)"
        )
        if not metrics["most"]:
            break
        members = materialize(
            _assign_probes(postings, buckets, probe_quota, similarity)
        )
        drop_materialized(materialized, buckets)
        materialized = members
        candidates = materialize(_candidate_pairs(members, similarity))
        components = connected_components(
            _links(candidates, sets, similarity).union(components)
        )
        drop_materialized(candidates)
        if probe_quota >= metrics["most"]:
            break
        remaining = (
            members.filter("NOT probes").select(postings.columns).drop("component")
        )
        postings = with_component(remaining, components, "text_id")
        probe_quota = max(1, probe_quota) * PROBE_GROWTH
    drop_materialized(materialized, buckets)
    return components


def _unresolved_buckets(postings: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components.

    `main` is the bucket's largest component, and `outsiders` counts the texts outside it.
    """
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("least_size"),
        F.min(F.struct("oddness", "text_id")).alias("centre"),
    )
    buckets = component_stats.groupBy("shingle").agg(
        F.sum("n").alias("total"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.max(F.struct("n", "component"))["component"].alias("main"),
        F.min("least_size").alias("least_size"),
        F.min("centre")["text_id"].alias("centre"),
    )
    return buckets.filter("outsiders > 0")


def _assign_probes(
    postings: DataFrame, buckets: DataFrame, quota: int, similarity: SimilarityConfig
) -> DataFrame:
    """Flag each bucket's probe texts in the `probes` column.

    A `quota` of 0 selects the bucket's `centre`. Otherwise, about `quota` texts are sampled from
    outside its largest component.
    """
    members = lookup(postings, buckets, "shingle", "inner")
    is_sampled = (
        f"component <> main AND pmod(xxhash64(text_id, {quota}L), outsiders) < {quota}"
    )
    return members.filter(similarity.reached("rest", "size", "least_size")).selectExpr(
        *postings.columns,
        f"{is_sampled if quota else 'text_id = centre'} AS probes",
        f"ceil(least(outsiders, {max(1, quota)}) / {TILE_TEXTS}) AS n_rows",
        f"ceil(total / {TILE_TEXTS}) AS n_columns",
    )


def _candidate_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return distinct pairs of a probe and a text from another component in the same bucket."""
    member_struct = F.struct("text_id", "component", "size", "rest")

    def assign_tiles(
        df: DataFrame, alias: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return df.select(
            "shingle",
            member_struct.alias(alias),
            F.expr(f"pmod(xxhash64(text_id), n_{hashed_axis}s) AS tile_{hashed_axis}"),
            F.expr(
                f"explode(sequence(0, n_{replicated_axis}s - 1)) AS tile_{replicated_axis}"
            ),
        )

    probes = assign_tiles(members.filter("probes"), "a", "row", "column").hint("merge")
    joined = assign_tiles(members, "b", "column", "row").join(
        probes, ["shingle", "tile_row", "tile_column"]
    )
    can_match = similarity.reached("least(a.rest, b.rest)", "a.size", "b.size")
    pairs = joined.filter(f"a.component <> b.component AND {can_match}").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return pairs.selectExpr(
        "a.text_id AS a",
        "b.text_id AS b",
        "a.component AS a_group",
        "b.component AS b_group",
    ).distinct()


def _links(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return component pairs for candidates passing both hash prefix filters and the exact check."""
    sides = {
        side: sets.selectExpr(
            f"text_id AS {side}",
            *(f"{c} AS {side}_{c}" for c in ("size", "prefix", "shingles")),
        )
        for side in "ab"
    }

    def count_prefix_overlap(start: str) -> Column:
        prefixes = (f"slice({s}_shingles, {start.format(s)}, {s}_prefix)" for s in "ab")
        return F.size(F.array_intersect(*map(F.expr, prefixes)))

    min_overlap = F.expr(similarity.least_prefix_overlap("least(a_size, b_size)"))
    can_match = (count_prefix_overlap("1") >= min_overlap) & (
        count_prefix_overlap("-{}_prefix") >= min_overlap
    )
    is_match = similarity.reached(
        "size(array_intersect(a_shingles, b_shingles))", "a_size", "b_size"
    )
    pairs = lookup_each(candidates, sides, "inner")
    return pairs.filter(F.when(can_match, F.expr(is_match))).select(
        "a_group", "b_group"
    )
