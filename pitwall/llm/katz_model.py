"""Score texts with a Katz backoff model of word pairs learned from the corpus.

A word has its Good-Turing discounted probability; what the discounts free goes to unknown words. A
pair seen has the discounted probability of its second word after the first. After a word h, any other
word w has the probability alpha(h) * P(w), where alpha(h) is chosen so that all probabilities after h
sum up to exactly one. The log probability of a text adds this up token by token.

Texts are read once and kept as slices of numbers. Words are numbered by falling frequency, which keeps
the numbers of most tokens small, and the frequency of a word follows from its number by a table of the
distinct frequencies: N tokens have at most sqrt(2 N) of these. Pairs are then counted and stored in
parts, all pairs of a first word together, and each text asks these parts for its own pairs. Neither
the tables nor the texts are ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.packing import count_parts, joined, pack, restore, steps, unpack
from pitwall.llm.quality_trees import remainder
from pitwall.llm.scratch import Scratch
from pitwall.llm.text_arrays import distinct, find_words, hash_spans, lower, releasing, slices, sum_by_document

#: Hash of the end of a text, and numbers of its start and of words that training texts lack.
END, START, UNKNOWN = 1, 0, (1 << 63) - 1
#: Counts above this are not discounted.
MOST_DISCOUNTED = 5
SLICE_BYTES = 1 << 23
PART_BYTES = 24_000_000
#: Occurrences of a first word whose pairs lie in one part; those of a more common word are dealt over several.
MOST_TOGETHER = 1_000_000
#: Sums travel as whole billionths.
UNIT = 1e-9

_MIX = np.uint64(0x9E3779B97F4A7C15)


def good_turing(count_of: dict[int, int], most: int = MOST_DISCOUNTED) -> list[float]:
    """Katz's discount for counts 0 (unused) to most; count_of has the number of n-grams with each count.

    Where a corpus is too small or too odd for the formula, half a count is taken off.
    """
    out = [1.0]
    ones = count_of.get(1, 0)
    over = (most + 1) * count_of.get(most + 1, 0) / ones if ones else 1.0
    for r in range(1, most + 1):
        here, above = count_of.get(r, 0), count_of.get(r + 1, 0)
        ratio = ((r + 1) * above / (r * here) - over) / (1 - over) if here and over < 1 else 0.0
        out.append(ratio if 0 < ratio < 1 else (r - 0.5) / r)
    return out


def discounted(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    factors = np.append(discounts, 1.0)
    return counts * factors[np.minimum(counts, len(discounts))]


class Words(NamedTuple):
    """What word numbers say: the first number of each distinct frequency, falling, and the frequency."""

    firsts: np.ndarray
    counts: np.ndarray
    discounts: list[float]
    tokens: int
    distinct: int
    texts: int
    unknown: float

    def count(self, numbers: np.ndarray) -> np.ndarray:
        """Occurrences in training texts."""
        if not len(self.firsts):
            return np.zeros(len(numbers), np.int64)
        found = self.counts[np.maximum(np.searchsorted(self.firsts, numbers, "right") - 1, 0)]
        return np.where(numbers == UNKNOWN, 0, np.where(numbers == START, self.texts, found))

    def probability(self, numbers: np.ndarray) -> np.ndarray:
        return np.where(numbers == UNKNOWN, self.unknown, discounted(self.count(numbers), self.discounts) / max(self.tokens, 1))

    def place(self, first: np.ndarray, second: np.ndarray, parts: int) -> np.ndarray:
        """The part that holds a pair."""
        spread = (1 + self.count(first) // MOST_TOGETHER).astype(np.uint64)
        mixed = (first.astype(np.uint64) * np.uint64(1 << 20) + second.astype(np.uint64) % spread) * _MIX
        return ((mixed ^ (mixed >> np.uint64(31))) * _MIX >> np.uint64(33)).astype(np.int64) % parts


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of texts: their distinct words, the count of each in training texts, and all tokens as places among them."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for texts in slices(batch.column("text"), SLICE_BYTES):
            data = lower(texts.data)
            words = find_words(data, texts.bounds)
            hashes = np.maximum(hash_spans(data, words.starts, words.ends) >> np.uint64(1), np.uint64(END + 1))
            tokens, sizes = np.insert(hashes, words.firsts[1:], np.uint64(END)), words.counts() + 1
            rows = batch.slice(texts.first, texts.last - texts.first)
            held_out = rows.column("held_out").to_numpy(zero_copy_only=False)
            known, _, which = distinct(tokens)
            counts = np.bincount(which, np.repeat(~held_out, sizes), len(known)).astype(np.int64)
            ids = rows.column("doc_id")
            about = pack(
                ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8),
                held_out.astype(np.uint8), sizes.astype(np.int64),
            )
            columns = [[number], [known.astype(np.int64)], [counts], [pack(which.astype(np.uint32))], [about]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, kinds)], ["slice", "words", "counts", "tokens", "about"]
            )
            number += 1


def _renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each slice as numbers that hold in the whole corpus."""
    for batch in batches:
        for i in range(batch.num_rows):
            numbers = np.full(batch.column("distinct")[i].as_py(), UNKNOWN)
            known = batch.column("known")[i].values
            if known is not None:
                numbers[known.field("at").to_numpy()] = known.field("number").to_numpy()
            (which,) = unpack(batch.column("tokens")[i].as_py())
            yield pa.RecordBatch.from_arrays(
                [batch.column("slice")[i : i + 1], pa.array([pack(numbers[which])], pa.binary()), batch.column("about")[i : i + 1]],
                ["slice", "tokens", "about"],
            )


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Of each slice its number, all tokens, the token before each (or START), and what is known of its texts."""
    for batch in batches:
        for i in range(batch.num_rows):
            (tokens,), about = unpack(batch.column("tokens")[i].as_py()), unpack(batch.column("about")[i].as_py())
            before = np.concatenate([[START], tokens[:-1]])
            before[np.cumsum(about[3])[:-1]] = START
            yield batch.column("slice")[i].as_py(), tokens, before, about


def _by_part(places: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each part in sorted places, and where its rows are."""
    present, starts = np.unique(places, return_index=True)
    for part, start, end in zip(present.tolist(), starts, np.append(starts[1:], len(places))):
        yield part, slice(start, end)


def _count_pairs(words: Words, parts: int):
    """Pairs of the training texts of each slice with their counts, by part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, second, first, (_, _, held_out, sizes) in _tokens(batches):
            training = np.repeat(held_out == 0, sizes)
            first, second, counts = _added_up(first[training], second[training], np.ones(training.sum(), np.int64))
            places = words.place(first, second, parts)
            order = np.argsort(places, kind="stable")
            places, first, second, counts = places[order], first[order], second[order], counts[order]
            found = [(part, pack(steps(first[x].astype(np.uint64)), second[x], counts[x].astype(np.uint32))) for part, x in _by_part(places)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], pa.int32()), pa.array([x for _, x in found], pa.binary())], ["part", "pairs"]
            )

    return count


def _added_up(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, and the total of each."""
    order = np.lexsort((second, first))
    first, second, counts = first[order], second[order], counts[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    starts = np.flatnonzero(new)
    return first[starts], second[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _add_up_part(table: pa.Table) -> pa.Table:
    """Total counts of the pairs of one part, and how many pairs have each small count."""
    found = [unpack(x.as_py()) for x in table["pairs"]]
    first, second, counts = _added_up(
        joined([restore(x[0]).astype(np.int64) for x in found], np.int64), joined([x[1] for x in found], np.int64),
        joined([x[2].astype(np.int64) for x in found], np.int64),
    )
    rare = np.bincount(np.minimum(counts, MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)[: MOST_DISCOUNTED + 2]
    packed = pack(steps(first.astype(np.uint64)), second, counts)
    return pa.table({"part": table["part"][:1], "pairs": pa.array([packed], pa.binary()), "rare": pa.array([rare.tolist()], pa.list_(pa.int64()))})


class Contexts(NamedTuple):
    """First words of pairs in order, the discounted counts after each and the single probabilities of what follows."""

    words: np.ndarray
    kept: np.ndarray
    single: np.ndarray

    def weights(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Per first word, what discounted counts are divided by, and the weight of all words never seen after it.

        Where every count is too high for a discount, one more occurrence is assumed, so that words
        never seen there keep a chance.
        """
        seen = words.count(self.words).astype(float)
        seen += self.kept > seen - 1e-6
        return seen, (1 - self.kept / seen) / np.maximum(1 - self.single, 1e-12)


def contexts_of(first: np.ndarray, second: np.ndarray, counts: np.ndarray, words: Words, discounts: list[float]) -> Contexts:
    present, starts = np.unique(first, return_index=True)
    add = lambda values: np.add.reduceat(values, starts) if len(starts) else values
    return Contexts(present, add(discounted(counts, discounts)), add(words.probability(second)))


def _shared_contexts(words: Words, discounts: list[float]):
    """Contexts of the first words whose pairs lie in several parts, as far as each part knows them."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("pairs"):
                first, second, counts = unpack(value.as_py())
                first = restore(first).astype(np.int64)
                spread = words.count(first) >= MOST_TOGETHER
                found = contexts_of(first[spread], second[spread], counts[spread], words, discounts)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["word", "kept", "single"])

    return share


def _ask(words: Words, parts: int):
    """Pairs of the texts of each slice, by part; one more row has what the slice knows by itself."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, second, first, (ids, missing, held_out, sizes) in _tokens(batches):
            firsts = np.concatenate([[0], np.cumsum(sizes)])
            counts = words.count(second)
            # After a word that training texts lack, each word has its single probability.
            alone = np.where(first == UNKNOWN, np.log10(words.probability(second)), 0.0)
            base = np.log10((counts + 1) / (words.tokens + words.distinct + 1))
            sums = [sum_by_document(np.rint(x / UNIT).astype(np.int64), firsts) for x in (alone, base)]
            about = pack(ids, missing, held_out, sizes, *sums, sum_by_document((counts > 0).astype(np.int64), firsts))
            asked = first != UNKNOWN
            owners = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)[asked]
            first, second = first[asked], second[asked]
            places = words.place(first, second, parts)
            order = np.lexsort((first, places))
            places, first, second, owners = places[order], first[order], second[order], owners[order]
            found = [(part, pack(steps(first[x].astype(np.uint64)), second[x], owners[x])) for part, x in _by_part(places)]
            count = len(found) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array([*(x for x, _ in found), number % parts], pa.int32()), pa.array([number] * count, pa.int64()),
                pa.array([*(x for _, x in found), None], pa.binary()), pa.array([None] * (count - 1) + [about], pa.binary()),
            ], ["part", "slice", "asked", "about"])

    return ask


def _answer(words: Words, discounts: list[float], shared: Contexts):
    """For one part, the log probability that its pairs add to each text of each slice."""

    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        first, second, counts = unpack(stored["pairs"][0].as_py()) if len(stored) else (np.empty(0, np.uint64), *np.empty((2, 0), np.int64))
        first = restore(first).astype(np.int64)
        own = contexts_of(first, second, counts, words, discounts)
        at = np.searchsorted(own.words, shared.words)
        here = np.flatnonzero(np.append(own.words, -1)[at] == shared.words)
        own.kept[at[here]], own.single[at[here]] = shared.kept[here], shared.single[here]
        # A common word may have no pair in this part, which then has to know it all the same.
        others = np.setdiff1d(np.arange(len(shared.words)), here)
        order = np.argsort(np.concatenate([own.words, shared.words[others]]), kind="stable")
        own = Contexts(*(np.concatenate([x, y[others]])[order] for x, y in zip(own, shared)))
        seen, left = own.weights(words)
        after = discounted(counts, discounts) / seen[np.searchsorted(own.words, first)]
        keys = _pair_keys(first, second)
        order = np.argsort(keys)
        keys, after = keys[order], after[order]
        replies = []
        for value in asked["asked"]:
            if not value.is_valid:
                replies.append(None)
                continue
            a, b, owners = unpack(value.as_py())
            a = restore(a).astype(np.int64)
            at = np.minimum(np.searchsorted(keys, _pair_keys(a, b)), max(len(keys) - 1, 0))
            found = keys[at] == _pair_keys(a, b) if len(keys) else np.zeros(len(a), bool)
            context = np.minimum(np.searchsorted(own.words, a), max(len(own.words) - 1, 0))
            known = own.words[context] == a if len(own.words) else np.zeros(len(a), bool)
            weight = np.where(known, left[context], 1.0) if len(left) else np.ones(len(a))
            chance = np.where(found, after[at] if len(after) else 1.0, weight * words.probability(b))
            texts, which = np.unique(owners, return_inverse=True)
            # Whole numbers add up alike in any order.
            sums = np.zeros(len(texts), np.int64)
            np.add.at(sums, which, np.rint(np.log10(chance) / UNIT).astype(np.int64))
            replies.append(pack(texts, sums))
        return pa.table({"slice": asked["slice"], "sums": pa.array(replies, pa.binary()), "about": asked["about"]})

    return answer


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One evenly spread number for each pair."""
    mixed = (first.astype(np.uint64) * _MIX ^ second.astype(np.uint64)) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)


def _finish(tokens: int):
    def finish(table: pa.Table) -> pa.Table:
        ids, missing, held_out, sizes, score, base, known = unpack(next(x.as_py() for x in table["about"] if x.is_valid))
        score = score.copy()
        for value in table["sums"]:
            if value.is_valid:
                texts, sums = unpack(value.as_py())
                score[texts] += sums
        return pa.table({
            "doc_id": pa.array(ids, pa.int64(), mask=missing == 1), "held_out": held_out == 1, "n_tokens": sizes, "n_known": known,
            "train_tokens": np.full(len(ids), tokens), "base_score": base * UNIT, "score": score * UNIT,
        })

    return finish


def _number_words(read: DataFrame, scratch: Scratch) -> tuple[DataFrame, Words]:
    """The slices with their words numbered, most frequent first, and what the numbers say."""
    found = read.select("slice", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "x"))
    found = found.select("slice", "at", F.col("x.words").alias("word"), F.col("x.counts").alias("n"))
    totals = found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")
    ordered = totals.repartitionByRange(F.desc("n"), "word").sortWithinPartitions(F.desc("n"), "word")
    words = scratch.store(ordered.select("word", "n", (F.monotonically_increasing_id() + START + 1).alias("number")), "words")
    table = words.groupBy("n").agg(F.min("number").alias("first"), F.count("*").alias("many")).orderBy("first").toPandas()
    many = dict(zip(table["n"].tolist(), table["many"].tolist()))
    discounts, tokens = good_turing(many), sum(n * x for n, x in many.items())
    counts = table["n"].to_numpy(np.int64)
    kept = float((discounted(counts, discounts) * table["many"].to_numpy()).sum())
    texts = words.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    known = found.drop("n").join(words.select("word", "number"), "word").groupBy("slice").agg(
        F.collect_list(F.struct("at", "number")).alias("known")
    )
    whole = read.select("slice", F.size("words").alias("distinct"), "tokens", "about").join(known, "slice", "left")
    numbered = scratch.store(whole.mapInArrow(_renumber, "slice long, tokens binary, about binary"), "numbered")
    scratch.drop_all_but("numbered")
    return numbered, Words(
        table["first"].to_numpy(np.int64), counts, discounts, tokens, sum(many.values()), texts, max(1 - kept / max(tokens, 1), 1e-12)
    )


def katz_scores(documents: DataFrame, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """The log10 probability of every text, by a model learned from the documents that are not held out.

    Texts are lower-cased (A-Z); a text's tokens are its words and one end. A document is held out
    where the checksum of its doc_id leaves held_out_fold when divided by folds. Returns one row for
    each row of documents: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens (all tokens of the training texts), base_score (add-one estimate of single tokens)
    and score. A NULL or empty text is a lone end; a NULL doc_id is not held out. Without training
    texts every token is unknown.
    """
    scratch = Scratch(documents.sparkSession, "katz_model")
    held_out = F.coalesce(remainder(folds) == held_out_fold, F.lit(False)).alias("held_out")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out)
    parts = count_parts(documents, PART_BYTES)
    read = scratch.store(rows.mapInArrow(_read, "slice long, words array<long>, counts array<long>, tokens binary, about binary"), "slices")
    numbered, words = _number_words(read, scratch)
    counted = numbered.mapInArrow(_count_pairs(words, parts), "part int, pairs binary")
    pairs = scratch.store(
        counted.groupBy("part").applyInArrow(releasing(_add_up_part), "part int, pairs binary, rare array<long>"), "pairs"
    )
    rare = pairs.agg(*(F.coalesce(F.sum(F.col("rare")[i]), F.lit(0)) for i in range(MOST_DISCOUNTED + 2))).first()
    discounts = good_turing(dict(enumerate(rare)))
    # Words so common are at most as many as the parts.
    shared = pairs.mapInArrow(_shared_contexts(words, discounts), "word long, kept double, single double")
    shared = shared.groupBy("word").agg(F.sum("kept").alias("kept"), F.sum("single").alias("single")).orderBy("word").toPandas()
    asked = numbered.mapInArrow(_ask(words, parts), "part int, slice long, asked binary, about binary")
    answers = asked.groupBy("part").cogroup(pairs.select("part", "pairs").groupBy("part")).applyInArrow(
        _answer(words, discounts, Contexts(*(shared[c].to_numpy() for c in shared))), "slice long, sums binary, about binary"
    )
    return answers.groupBy("slice").applyInArrow(
        _finish(words.tokens),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all rows of the documents table."""
    return katz_scores(spark.read.parquet(f"{folder}/documents.parquet"))
