"""Join documents whose sets of word n-grams are nearly equal, exactly, without comparing all pairs.

1. Copies within a task's documents fold into one. Shingles that only one document has can't be
   shared; every task asks, for its own shingles, which others also occur elsewhere. A document
   stays a candidate only if enough of its shingles do.
2. Candidates with equal sets fold into one. Two sets can only be similar if they share one of
   their rarest shingles (a prefix of the set, rarest first), which splits candidates into groups.
3. In a group, each document picks how long its prefix is and how many prefix shingles a partner
   must share: a prefix that is longer by one shingle must share one more. It takes the length at
   which reading the index and comparing the remaining candidates is cheapest. Pairs that pass are
   compared exactly.
4. Every pair that passes is compared once. Tasks return each document's number of links and one link
   towards the rest of its component, never the pairs, whose number grows with the square of a group.
   Large groups are cut into blocks, and each pair of blocks is one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.packing import count_parts, joined, pack, part_edges, restore, steps, unpack
from pitwall.llm.scratch import Scratch
from pitwall.llm.selecting import join_ids
from pitwall.llm.text_arrays import distinct, find_words, hash_spans, lower, releasing, shingles, slices

#: Bits of a shingle's hash that are kept.
BITS = 48
#: Longest addition to a prefix.
MOST_SHARED = 8
#: Bytes of text whose shingles one task looks up, and shingles that one task compares.
PART_BYTES = 16_000_000
BLOCK_SHINGLES = 1_000_000


def least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set must share with any set of at least that similarity."""
    return (sizes * percent + 99) // 100


def _ask(parts: int, words: int):
    """Per task slice and part of the hash range: shingles to look up, and those known to repeat."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 20
        for batch in batches:
            for texts in slices(batch.column("text"), 1 << 23):
                data = lower(texts.data)
                found = find_words(data, texts.bounds)
                hashes, owners = shingles(hash_spans(data, found.starts, found.ends), found.firsts, words)
                count = texts.last - texts.first
                sums = np.zeros(count, np.uint64)
                np.add.at(sums, owners, hashes)
                order = np.argsort(hashes, kind="stable")
                hashes, owners = hashes[order] >> np.uint64(64 - BITS), owners[order].astype(np.uint32)
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
                hashes, owners = hashes[new], owners[new]
                sizes = np.bincount(owners, minlength=count)
                _, first, which = distinct(sums)
                leaders = np.where(sizes > 0, first[which], np.arange(count))
                own = leaders[owners] == owners
                hashes, owners = hashes[own], owners[own]
                again = np.zeros(len(hashes), bool)
                again[1:] = hashes[1:] == hashes[:-1]
                repeated = again.copy()
                repeated[:-1] |= again[1:]
                ids = batch.column("doc_id")[texts.first : texts.last]
                documents = pack(
                    ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8),
                    sizes, leaders, sums,
                )
                edges = part_edges(hashes, parts, BITS)
                rows = []
                for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    h, d, known = hashes[a:b], owners[a:b], repeated[a:b]
                    tell = h[known & ~again[a:b]]
                    rows.append((part, number, pack(steps(h[~known]), d[~known], steps(tell)), pack(steps(h[known]), d[known])))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))]
                about = pa.array([documents if part == number % parts else None for part in range(parts)], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, about], names=["part", "slice", "ask", "known", "documents"])
                number += 1

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Of the shingles asked for in one part, those that occur in another document."""
    asked = [unpack(x.as_py()) for x in table["ask"]]
    hashes = [restore(x[0]) for x in asked]
    told = [restore(x[2]) for x in asked]
    sizes = np.array([len(x) for x in hashes])
    which = distinct(joined(hashes + told, np.uint64))[2]
    total = int(sizes.sum())
    # A slice tells of a shingle only if two of its documents have it.
    counts = np.bincount(which[:total], minlength=which.max(initial=0) + 1) + 2 * np.bincount(which[total:], minlength=which.max(initial=0) + 1)
    found = np.split(counts[which[:total]] > 1, np.cumsum(sizes)[:-1])
    replies = [pack(steps(h[f]), x[1][f]) for h, x, f in zip(hashes, asked, found)]
    return pa.table({"slice": table["slice"], "found": pa.array(replies, pa.binary()), "known": table["known"], "documents": table["documents"]})


def _sets(percent: int):
    """Documents of one slice; candidates with those of their shingles that others have too."""

    def gather(table: pa.Table) -> pa.Table:
        ids, valid, sizes, leaders, sums = unpack(next(x.as_py() for x in table["documents"] if x.is_valid))
        parts = [unpack(x.as_py()) for name in ("found", "known") for x in table[name]]
        hashes, owners = joined([restore(x[0]) for x in parts], np.uint64), joined([x[1] for x in parts], np.uint32)
        shared = np.bincount(owners, minlength=len(ids))
        candidate = (sizes > 0) & (leaders == np.arange(len(ids))) & (shared >= least_overlap(sizes, percent))
        order = np.argsort(owners, kind="stable")
        lists = np.split(hashes[order].astype(np.int64), np.cumsum(shared)[:-1])
        base = table["slice"][0].as_py() << 20
        return pa.table({
            "key": pa.array(base + np.arange(len(ids))),
            "doc_id": pa.array(ids, pa.int64(), mask=valid == 0),
            "n_shingles": pa.array(sizes, pa.int64()),
            "leader": pa.array(base + leaders),
            "copies": pa.array(np.bincount(leaders, minlength=len(ids))[leaders]),
            "sums": pa.array(sums.astype(np.int64)),
            "shared": pa.array([x if c else None for x, c in zip(lists, candidate)], pa.list_(pa.int64())),
        })

    return gather


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several ranges, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def prefix_lengths(costs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, percent: int):
    """Prefix length of each document, and the prefix shingles that a partner must share.

    costs holds, for each document's shingles, rarest first, how many documents have each. Shingles
    that no other document has are not listed, but come before all others.
    """
    need = least_overlap(sizes, percent)
    read = np.concatenate([[0], np.cumsum(costs)])
    best = np.full(len(sizes), np.inf)
    chosen, must = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    for more in range(1, MOST_SHARED + 1):
        length = np.clip(lengths - need + more, 0, lengths)
        entries = read[starts + length] - read[starts]
        # Candidates share more entries each, so there are fewer; comparing one reads its shingles.
        cost = np.where(more <= need, entries + entries / more * lengths / 8, np.inf)
        better = cost < best
        best[better], chosen[better], must[better] = cost[better], length[better], more
    return chosen, must


def link_sets(
    sizes: np.ndarray, lists: list[np.ndarray], percent: int, copies: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Of each set, the first set that it is linked with, directly or through others, and its number of links.

    lists holds the shingles of each set that others may have; sizes counts all of its shingles. A
    link with a set counts once for each of its copies. Where there are two blocks, only sets of
    different blocks are compared.
    """
    lengths = np.array([len(x) for x in lists])
    starts = np.cumsum(lengths) - lengths
    owners = np.repeat(np.arange(len(lists)), lengths)
    which = distinct(np.concatenate(lists))[2]
    counts = np.bincount(which)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    tokens = rank[which]
    order = np.argsort(owners * len(counts) + tokens)
    tokens, costs = tokens[order], counts[which[order]]
    prefix, must = prefix_lengths(costs, starts, lengths, sizes, percent)

    # Sets by prefix token. Sets leave in the order in which they are listed, so begins needs only to move on.
    entries = tokens[_ranges(starts, prefix)]
    postings = np.repeat(np.arange(len(lists)), prefix)[np.argsort(entries, kind="stable")]
    begins = np.concatenate([[0], np.cumsum(np.bincount(entries, minlength=len(counts)))])
    ends, two = begins[1:].copy(), bool((blocks != blocks[0]).any())
    mine, above, links = np.zeros(len(counts), bool), np.arange(len(lists)), np.zeros(len(lists), np.int64)
    for one in range(len(lists)):
        look = tokens[starts[one] : starts[one] + prefix[one]]
        begins[look] += 1
        near = postings[_ranges(begins[look], ends[look] - begins[look])]
        if two:
            near = near[blocks[near] != blocks[one]]
        near, shared = _tally(near, len(lists))
        near = near[shared >= np.minimum(must[one], must[near])]
        if not len(near):
            continue
        own = tokens[starts[one] : starts[one] + lengths[one]]
        mine[own] = True
        first, end = starts[near[0]], starts[near[-1]] + lengths[near[-1]]
        if end - first < 4 * lengths[near].sum():
            # Most sets from the first to the last are near: reading all of them is faster than picking.
            read, begin = tokens[first:end], starts[near] - first
        else:
            read, begin = tokens[_ranges(starts[near], lengths[near])], np.cumsum(lengths[near]) - lengths[near]
        hits = np.zeros(len(read) + 1, np.int32)
        np.cumsum(mine[read], out=hits[1:])
        both = (hits[begin + lengths[near]] - hits[begin]).astype(np.int64)
        mine[own] = False
        linked = near[100 * both >= percent * (sizes[one] + sizes[near] - both)]
        links[linked] += copies[one]
        links[one] += copies[linked].sum()
        members = np.append(linked, one)
        tops = _tops(above, members)
        above[members] = above[tops] = tops.min()
    return _tops(above, np.arange(len(lists))), links


def _tally(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, all below limit, in order, and how often each occurs."""
    if 8 * len(values) < limit:
        return np.unique(values, return_counts=True)
    counts = np.bincount(values, minlength=limit)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _tops(above: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Follow above from each member to the end."""
    while True:
        higher = above[members]
        if np.array_equal(higher, members):
            return members
        members = higher


def _link(percent: int):
    def link(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        lists = table["shared"].combine_chunks()
        bounds = lists.offsets.to_numpy()
        values = lists.values.to_numpy()
        tops, links = link_sets(
            table["n_shingles"].to_numpy(), [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])], percent,
            table["copies"].to_numpy(), table["own"].to_numpy(),
        )
        linked = links > 0
        return pa.table({"a": keys[linked], "b": keys[tops[linked]], "links": links[linked]})

    return link


def _candidate_groups(texts: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """node and root: candidates that may be similar, directly or through others, have one root."""
    entries = texts.select("key", "n_shingles", F.explode("shared").alias("shingle"))
    counts = entries.groupBy("shingle").count().where("count > 1")
    listed = entries.join(counts, "shingle").groupBy("key", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("listed")
    )
    length = F.expr(f"greatest(0, cast(size(listed) - (n_shingles * {percent} + 99) div 100 + 1 as int))")
    prefixes = scratch.store(listed.select("key", F.explode(F.slice("listed", 1, length)).alias("entry")), "prefixes")
    prefixes = prefixes.select("key", F.col("entry.shingle").alias("shingle"))
    hubs = prefixes.groupBy("shingle").agg(F.min("key").alias("hub"))
    edges = prefixes.join(hubs, "shingle").select(F.col("key").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges, scratch, "groups")


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams have at least percent % in common.

    Texts are lower-cased (A-Z). A text's set holds its distinct runs of words words; a shorter text
    has one, its whole sequence. Two documents link when their intersection is at least percent % of
    their union. Returns one row for each row of documents: doc_id, n_shingles (size of its set),
    component_id (the smallest doc_id reachable by links, its own included) and n_links (how many
    other documents it links with directly, exact copies included). Texts that are NULL or have no
    words have an empty set and link with nothing. Rows with the same doc_id are separate documents;
    a component whose documents all have a NULL doc_id has a NULL component_id.
    """
    scratch = Scratch(documents.sparkSession, "jaccard_join")
    parts = count_parts(documents, PART_BYTES)
    asked = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _ask(parts, words), "part int, slice long, ask binary, known binary, documents binary"
    )
    answered = asked.groupBy("part").applyInArrow(releasing(_answer), "slice long, found binary, known binary, documents binary")
    sets = scratch.store(
        answered.groupBy("slice").applyInArrow(
            releasing(_sets(percent)), "key long, doc_id long, n_shingles long, leader long, copies long, sums long, shared array<long>"
        ),
        "sets",
    )
    candidates = sets.where("shared is not null")
    firsts = candidates.groupBy("n_shingles", "sums").agg(F.min("key").alias("first"), F.sum("copies").alias("copies"))
    copies = candidates.select("key", "n_shingles", "sums").join(firsts, ["n_shingles", "sums"])
    texts = candidates.drop("copies").join(firsts.select(F.col("first").alias("key"), "copies"), "key")
    texts = scratch.store(texts.select("key", "n_shingles", "copies", "shared"), "texts")
    grouped = texts.join(_candidate_groups(texts, percent, scratch).withColumnRenamed("node", "key"), "key")
    blocks = grouped.groupBy("root").agg(F.ceil(F.sum(F.size("shared")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    paired = grouped.join(blocks, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = paired.select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "key", "n_shingles", "copies", "shared")
    links = scratch.store(tasks.groupBy("root", "i", "j").applyInArrow(_link(percent), "a long, b long, links long"), "linked")
    edges = links.select("a", "b").union(sets.select("key", "leader")).union(copies.select("key", "first"))
    members = connected_components(edges, scratch, "links")
    others = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    counted = copies.join(others, "first", "left").select(
        F.col("key").alias("leader"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    placed = sets.select("key", "doc_id", "n_shingles", "leader", "copies").join(members.withColumnRenamed("node", "key"), "key", "left")
    placed = placed.join(counted, "leader", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "key").alias("root"), F.coalesce("n_links", F.col("copies") - 1).alias("n_links")
    )
    placed = scratch.store(placed, "placed")
    names = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    scratch.drop_all_but("placed")
    return placed.join(names, "root").select("doc_id", "n_shingles", "component_id", "n_links")


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows of documents without near copies: of each component, the document with the smallest doc_id stays.

    Of rows that repeat a doc_id and text, one stays. Documents with a NULL doc_id stay.
    """
    scratch = Scratch(documents.sparkSession, "near_copies")
    members = scratch.store(jaccard_components(documents, words, percent), "members").where("doc_id is not null")
    copies = members.where("doc_id != component_id").select("doc_id").distinct()
    again = members.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = join_ids(documents, copies, "left_anti")
    if again.isEmpty():
        return kept
    return join_ids(kept, again, "left_anti").union(join_ids(kept, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all rows of the documents table."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"))
