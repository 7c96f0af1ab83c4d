"""Group near-duplicate documents by an exact Jaccard join of their word shingles.

1. Deduplicate documents with identical shingle sets, and prune those with too many unshared
   shingles to match any other. Build an inverted index of the rest.
2. Apply prefix filtering: with posting lists sorted by length, two similar documents must share a
   list in their *prefixes*. The smallest document on a document's prefix lists defines its cell.
3. Split cells into segments of bounded size, and replicate to each the cell's *hub*, the document
   whose shingles are the most common. A task indexes a segment and searches it with DivideSkip.
   This connects any number of near-duplicates of a text at linear cost.
4. So that no link is missed, every document then probes the segments of all others on its prefix
   lists, unless they are known to be in its component or were already compared with it.

Pairs within a group are never enumerated: only enough links to connect it are kept. Every join on
a key shared by a group of duplicates is salted or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm import arrays, shingles
from feedmill.llm.corpus import (
    KEY,
    index_range,
    join_groups,
    join_sparse,
    key_columns,
    with_document_key,
    broadcast_if_small,
    with_results,
)
from feedmill.llm.divide_skip import InvertedIndex, ShingleSet, link_similar_sets
from feedmill.llm.texts import sanitize_text
from feedmill.operators.components import connected_components
from feedmill.storage.scratch import materialize

_POSTINGS_PER_SEGMENT = 500_000
# One in this many documents also probes another segment of its cell, to connect the segments.
_REPRESENTATIVE_SHARE = 16
_PROBES_PER_MEMBER = 8


def near_duplicate_groups(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5, segment_size: int = 256
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id in its connected component. Other columns are ignored. See ``shingle_sets`` for the
    definition of a shingle. ``segment_size`` only affects how the work is partitioned.

    Null texts and texts without words match nothing, and there is no limit on text length. The
    threshold is inclusive. Rows that share an id are one document, represented by the text with the
    lowest hash. A row with a null id matches nothing and has a null component. Empty input yields
    an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    profile = shingles.shingle_set_profile(shingle_words).alias("set")
    profiles = docs.select("doc_id", *key_columns(), profile).select(
        "doc_id", *KEY, "set.*"
    )
    profiles = materialize(profiles, "shingle-sets")
    documents = _profile_documents(profiles)

    texts = docs.dropna(subset="doc_id").select(
        *key_columns(), sanitize_text("text").alias("text")
    )
    candidates = _find_candidates(texts, documents, percent, shingle_words)
    texts = join_sparse(texts, candidates, KEY, "left_semi").dropDuplicates(["doc"])
    roots = _find_components(
        shingles.build_inverted_index(texts, shingle_words), percent, segment_size
    )

    grouped = join_groups(documents, roots.toDF("original", "root"), "original", "left")
    grouped = grouped.select("doc", F.coalesce("root", "original"))
    grouped = broadcast_if_small(
        grouped.toDF("doc_id", "root").filter("root != doc_id"), "groups"
    )
    result = profiles.join(grouped, "doc_id", "left")
    result = result.select("doc_id", "size", F.coalesce("root", "doc_id"))
    return result.toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep the rows with the smallest id in each group or a null id, preserving all columns."""
    groups = near_duplicate_groups(docs, percent, shingle_words)
    duplicate_ids = groups.filter("component_id != doc_id").select("doc_id")
    keyed_docs = with_document_key(docs).select("row.doc_id", "row")
    return with_results(
        join_sparse(keyed_docs, duplicate_ids, ["doc_id"], "left_anti"), {}
    )


def _profile_documents(profiles: DataFrame) -> DataFrame:
    """Return one row per id with shingles. ``original`` is the smallest id with the same set."""
    min_version = F.min(F.struct("version", "size", "digest")).alias("text")
    by_id = (
        profiles.dropna(subset="doc_id")
        .groupBy("doc")
        .agg(min_version, F.count("*").alias("rows"))
    )
    documents = materialize(
        by_id.select("doc", "rows", "text.*").filter("size > 0"), "documents"
    )
    by_digest = documents.groupBy("digest").agg(
        F.min("doc").alias("original"), F.count("*").alias("n")
    )
    documents = join_groups(
        documents, by_digest.filter("n > 1").drop("n"), "digest", "left"
    )
    return documents.withColumn("original", F.coalesce("original", "doc"))


def _find_candidates(
    texts: DataFrame, documents: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return the keys of the deduplicated documents that may share enough shingles to match."""
    total_shingles = documents.agg(F.sum("size")).first()[0] or 0
    unshared_counts = shingles.count_private_shingles(
        texts.select("doc", "text"), width, total_shingles
    )
    originals = documents.filter("doc = original").join(unshared_counts, "doc", "left")
    n_shared = F.col("size") - F.coalesce("private", F.lit(0))
    # For an id with several rows the count sums over all their texts, so it can't be used to prune.
    is_candidate = (100 * n_shared >= percent * F.col("size")) | (F.col("rows") > 1)
    return originals.filter(is_candidate).select(KEY)


def _find_components(postings: DataFrame, percent: int, segment_size: int) -> DataFrame:
    """Return the connected components of the indexed documents as ``node, root`` rows."""
    sets = materialize(_build_weighted_sets(postings, percent), "indexed-sets")
    prefixes = materialize(_build_prefixes(sets, percent), "heads")

    doc_cells = prefixes.groupBy("doc", "load", "centrality").agg(
        F.min("anchor").doc.alias("cell")
    )
    assignments = _assign_segments(
        doc_cells.withColumn("root", F.col("doc")), segment_size
    )
    parts = F.when(F.col("is_hub"), index_range(F.col("parts"))).otherwise(
        F.array("part")
    )
    members = assignments.withColumn("part", F.explode(parts))
    sampled = assignments.filter(
        (F.col("part") > 0) & (F.hash("doc") % _REPRESENTATIVE_SHARE == 0)
    )
    sampled = sampled.withColumn("part", F.shiftright("part", 1))
    components = connected_components(
        _search_segments(sets, members, sampled, percent, among_members=True)
    )

    assignments = _assign_segments(
        _regroup_by_component(assignments, components, segment_size), segment_size
    )
    targets, probes = _distribute_probes(
        assignments, _plan_probes(prefixes, assignments), segment_size
    )
    new_links = materialize(
        _search_segments(sets, targets, probes, percent, among_members=False), "links"
    )
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.union(new_links))
    )


def _build_weighted_sets(postings: DataFrame, percent: int) -> DataFrame:
    """Collect each document's lists and weights, and its prefix lists with their suffix weights."""
    longest_first = Window.partitionBy("doc").orderBy(F.desc("length"), F.desc("list"))
    ranked = postings.withColumn("remaining", F.sum("weight").over(longest_first))
    in_prefix = 100 * F.col("remaining") >= percent * F.col("size")
    sets = ranked.groupBy("doc", "size").agg(
        F.collect_list(F.struct("list", "weight")).alias("all"),
        F.collect_list(F.when(in_prefix, F.struct("list", "remaining"))).alias("heads"),
        (F.sum(F.col("weight") * F.col("length")) / F.col("size")).alias("centrality"),
    )
    sets = sets.withColumns(
        {"lists": F.col("all.list"), "weights": F.col("all.weight")}
    )
    return sets.filter(F.size("heads") > 0).drop("all")


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return prefix postings that may match, with each list's smallest document as ``anchor``."""
    n_postings = F.size("lists").alias("load")
    prefixes = sets.select("doc", "size", "centrality", n_postings, F.inline("heads"))
    anchors = prefixes.groupBy("list").agg(
        F.min(F.struct("size", "doc")).alias("anchor"), F.count("*").alias("n")
    )
    prefixes = join_groups(prefixes, anchors.filter("n > 1").drop("n"), "list")
    min_pair_size = F.col("size") + F.col("anchor.size")
    may_match = (100 + percent) * F.col("remaining") >= percent * min_pair_size
    return prefixes.filter(may_match).select(
        "list", "doc", "load", "centrality", "anchor"
    )


def _assign_segments(docs: DataFrame, segment_size: int) -> DataFrame:
    """Hash-partition each ``cell`` into ``parts`` segments and assign each document a ``part``."""
    n_segments = F.greatest(
        F.count("*") / segment_size, F.sum("load") / _POSTINGS_PER_SEGMENT
    )
    hub = F.max(F.struct("centrality", "doc")).doc.alias("hub")
    cells = docs.groupBy("cell").agg(F.ceil(n_segments).cast("int").alias("parts"), hub)
    assignments = join_groups(docs, cells.filter("parts > 1"), "cell", "left").fillna(
        1, "parts"
    )
    part = F.pmod(F.xxhash64("doc"), "parts").cast("int")
    assignments = assignments.withColumns(
        {"part": part, "is_hub": F.col("doc") == F.col("hub")}
    )
    return materialize(assignments.drop("hub"), "segments")


def _regroup_by_component(
    assignments: DataFrame, components: DataFrame, segment_size: int
) -> DataFrame:
    """Move each large component to its own cell, and record the segments already searched."""
    large_components = (
        components.groupBy("root").count().filter(F.col("count") >= segment_size)
    )
    docs = assignments.drop("root").join(
        components.withColumnRenamed("node", "doc"), "doc", "left"
    )
    docs = docs.withColumn("root", F.coalesce("root", "doc"))
    docs = join_groups(docs, large_components, "root", "left")
    cell = F.when(F.col("count").isNull(), F.col("cell")).otherwise(
        F.bitwise_not("root")
    )
    searched = F.struct("cell", "part").alias("searched")
    return docs.select(
        "doc", "load", "centrality", "root", searched, cell.alias("cell")
    )


def _plan_probes(prefixes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the cells each document has yet to probe. The smaller cell probes the larger one."""
    is_resolved = (F.min("root") == F.max("root")) | (
        F.min("searched") == F.max("searched")
    )
    cells = assignments.groupBy("cell").agg(
        F.count("*").alias("docs"), is_resolved.alias("settled")
    )
    assignments = join_groups(assignments, cells, "cell")
    source_cell = F.struct("docs", "cell", "parts").alias("home")
    prefixes = prefixes.join(
        assignments.select("doc", "root", "settled", source_cell), "doc"
    )
    prefixes = materialize(
        prefixes.select("list", "doc", "root", "settled", "home"), "heads"
    )

    target_cells = prefixes.select("list", F.col("home").alias("host")).distinct()
    probes = join_groups(prefixes, target_cells, "list").filter(
        "home < host or home = host and not settled"
    )
    return probes.select("doc", "root", "host.cell", "host.parts").distinct()


def _distribute_probes(
    assignments: DataFrame, probes: DataFrame, segment_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of the probed segments and their probes. Hot segments are replicated."""
    probes = materialize(probes, "guests")
    n_replicas = (
        F.ceil(F.count("*") / (_PROBES_PER_MEMBER * segment_size))
        .cast("int")
        .alias("copies")
    )
    probed_cells = probes.groupBy("cell").agg(n_replicas)
    members, probes = (
        join_groups(df, probed_cells, "cell") for df in (assignments, probes)
    )
    members = members.withColumn("copy", F.explode(index_range(F.col("copies"))))
    probes = probes.withColumn("copy", F.pmod(F.hash("doc"), "copies"))
    probes = probes.withColumn("part", F.explode(index_range(F.col("parts"))))
    salted_part = F.col("part") + F.col("copy").cast("bigint") * F.col("parts")
    return members.withColumn("part", salted_part), probes.withColumn(
        "part", salted_part
    )


def _search_segments(
    sets: DataFrame,
    members: DataFrame,
    probes: DataFrame,
    percent: int,
    among_members: bool,
) -> DataFrame:
    """Repartition by segment, sort members before probes, and find the links in each segment."""
    columns = ["cell", "part", "doc", "root"]
    df = members.select(*columns, F.lit(False).alias("guest"))
    df = df.union(probes.select(*columns, F.lit(True))).join(sets.drop("heads"), "doc")
    df = df.repartition("cell", "part")
    df = df.sortWithinPartitions("cell", "part", "guest", "centrality", "doc")
    return df.mapInArrow(
        partial(_find_links, percent, among_members), "a bigint, b bigint"
    )


def _find_links(
    percent: int, among_members: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    links = []
    for _, rows in groupby(_read_sets(batches), itemgetter(0)):
        for link in _segment_links(rows, percent, among_members):
            links.append(link)
            if len(links) == _POSTINGS_PER_SEGMENT:
                yield _links_to_batch(links)
                links = []
    if links:
        yield _links_to_batch(links)


def _links_to_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(node_ids, pa.int64()) for node_ids in zip(*links)], ["a", "b"]
    )


def _read_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, ShingleSet]]:
    for batch in batches:
        list_ids, offsets = arrays.unpack_lists(batch["lists"])
        weights, _ = arrays.unpack_lists(batch["weights"])
        rows = batch.drop_columns(["lists", "weights"]).to_pylist()
        for row, (start, end) in zip(rows, pairwise(offsets.tolist())):
            weights_by_list = dict(
                zip(list_ids[start:end].tolist(), weights[start:end].tolist())
            )
            shingle_set = ShingleSet(
                row["doc"], row["root"], row["size"], weights_by_list
            )
            yield (row["cell"], row["part"]), row["guest"], shingle_set


def _segment_links(
    rows: Iterator[tuple[tuple, bool, ShingleSet]], percent: int, among_members: bool
) -> Iterator[tuple[int, int]]:
    """Link each probe once to every other component in the segment that has a matching member."""
    members = []
    for is_probe, group in groupby(rows, itemgetter(1)):
        sets = map(itemgetter(2), group)
        if not is_probe:
            members = list(sets)
            if among_members:
                members = link_similar_sets(members, percent)
                yield from (
                    (member.doc, member.root)
                    for member in members
                    if member.doc != member.root
                )
            continue
        index = InvertedIndex(members, percent)
        roots = {member.root for member in members}
        for probe in sets:
            unlinked_roots = roots - {probe.root}
            matches = index.matches(probe, lambda member: member.root in unlinked_roots)
            while unlinked_roots and (match := next(matches, None)):
                unlinked_roots.remove(match.root)
                yield probe.root, match.root
