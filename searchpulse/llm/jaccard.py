"""Join texts whose sets of word n-grams are nearly equal, and group them.

The join is exact, and built to compare few pairs:

1. Texts with equal sets form a class, and go on as one.
2. A set can only have a partner if it shares enough n-grams with other sets.
   Its n-grams with the smallest hashes show whether it does, which rules out
   most texts after counting a small part of all n-grams.
3. For the rest, n-grams are put in order, rare ones first. Two similar sets must
   share some of the first ones (their prefixes). A rare n-gram is indexed by
   itself. Frequent n-grams are indexed in combinations of two or three, with the
   prefix extended by as many as that needs.
4. Texts under one index entry are compared with one of them first. What that
   joins needs no comparing again, so a large group of near copies costs one
   comparison for each and not one for each pair. The pairs that remain between
   groups are compared at last.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.llm.components import connected_components
from searchpulse.llm.texts import WHITE, WordHasher, bytes_and_bounds, documents, map_texts, mixed
from searchpulse.session import materialize

#: An n-gram in more than 2**5 sets is indexed in pairs; in more than 2**10, in threes.
FREQUENT = (5, 10)
#: Rounds that compare with one member of an index entry, before the remaining pairs.
STAR_ROUNDS = 2
#: Tables of ids with up to this many rows (8 or 16 bytes each) are broadcast; beyond it, what they are joined with is shuffled.
MOST_BROADCAST = 1_000_000


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word n-grams are linked if intersection over union is ``percent`` or more."""

    words: int = 5
    percent: int = 80

    def missing(self, n: int | np.ndarray) -> int | np.ndarray:
        """How many of ``n`` n-grams a partner can lack."""
        return n - -(-n * self.percent // 100)

    def missing_in_larger(self, n: int) -> int:
        """How many of ``n`` n-grams a partner with as many or more can lack."""
        return n - -(-2 * n * self.percent // (100 + self.percent))

    def smallest(self, n: int | np.ndarray) -> int | np.ndarray:
        """The smallest size of a partner."""
        return -(-n * self.percent // 100)

    def shared_low(self, n: int | np.ndarray) -> int | np.ndarray:
        """How many n-grams, of the lowest by hash, a set keeps beyond those that a
        partner can lack: so many at least are in both sets' lowest."""
        return np.minimum(n - self.missing(n), self.missing(n) // 2 + 8)

    def possible(self, n: Column, own: Column, m: Column, other: Column) -> Column:
        """Whether sets of ``n`` and ``m`` n-grams can be linked, if ``own`` and ``other`` of them occur in one set only."""
        most = F.least(n - own, m - other)
        return most * (100 + self.percent) >= self.percent * (n + m)


def sent_if_few(ids: DataFrame) -> DataFrame:
    """A written table of ids, to be broadcast in a join if its rows are few enough."""
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids


def shingles(hasher: WordHasher, texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams; a shorter text is one n-gram."""
    hashes, _, _, bounds = hasher(*bytes_and_bounds(texts))
    rolled = mixed(hashes + np.uint64(1))
    for k in range(1, words):
        rolled[:-k] = mixed(rolled[:-k] ^ (hashes[k:] + np.uint64(k + 1)))
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            found.append(np.unique(rolled[a : b - words + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for h in hashes[a:b]:
                whole = mixed(whole ^ h)
            found.append(whole)
    return found


def describe_sets(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``high`` and ``half`` (a digest of the set), and ``low`` (its lowest hashes)."""

    def start():
        hasher = WordHasher(WHITE)

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            sets = shingles(hasher, texts, like.words)
            n = np.array([len(s) for s in sets], np.int64)
            high, half = (np.array([mixed(s ^ np.uint64(k)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for k in (0, 0x5851F42D4C957F2D))
            keep = np.where(100 * n >= like.percent * (n + 1), like.missing(n) + like.shared_low(n), 0)
            low = pa.array([s[:k].view(np.int64) for s, k in zip(sets, keep)], pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([ids, pa.array(n), pa.array(high), pa.array(half), low], ["doc_id", "n", "high", "half", "low"])

        return each

    return map_texts(docs, "n long, high long, half long, low array<long>", start)


def with_partners(sets: DataFrame, classes: DataFrame, like: Similarity) -> DataFrame:
    """The ``classes`` that share enough of their lowest n-grams with other sets."""
    tokens = sets.select("high", F.explode("low").alias("token"))
    alone = tokens.groupBy("token").agg(F.min("high").alias("high"), F.max("high").alias("other")).where("high = other")
    alone = alone.groupBy("high").agg(F.count(F.lit(1)).alias("alone"))
    missing = lambda n: n - F.ceil(n * like.percent / 100)
    shared = lambda n: F.least(n - missing(n), F.floor(missing(n) / 2) + 8)
    n, least = F.col("n"), F.ceil(F.col("n") * like.percent / 100)
    able = classes.where(100 * n >= like.percent * (n + 1))
    return able.join(alone, "high", "left").where(missing(n) + shared(n) - F.coalesce("alone", F.lit(0)) >= shared(least)).select("rep", "n", "high")


def full_sets(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id`` and ``tokens``, all n-gram hashes of each text."""

    def start():
        hasher = WordHasher(WHITE)
        return lambda ids, texts: pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in shingles(hasher, texts, like.words)], pa.list_(pa.int64()))], ["doc_id", "tokens"])

    return map_texts(docs, "tokens array<long>", start)


def prefix_entries(n: int, missing: int, alone: int, tokens: np.ndarray, like: Similarity) -> np.ndarray:
    """The index entries of a set, from its n-grams that other sets have too.

    ``tokens`` start with the power of two that covers their number of sets (see
    :func:`index_entries`) and are in order, rare ones first. The prefix ends when
    a partner that lacks no more than ``missing`` n-grams must share an entry. Of
    each class of n-grams indexed in combinations of k, a partner can have k - 1
    without sharing one, so the prefix grows by that. Classes are split by hash, so
    that combinations stay few in long texts. How finely depends on the smaller set
    of a pair, so a set near a power of two takes part at two levels.
    """
    need = missing + 1 - alone
    size = np.searchsorted(FREQUENT, tokens >> 57) + 1
    found: list[int] = []
    for level in {int(like.smallest(n)).bit_length(), int(n).bit_length()}:
        parts = max(1, int(like.missing(1 << (level - 1))) // 3)
        groups: dict[tuple[int, int], list[int]] = {}
        weight = 0
        for k, t in zip(size.tolist(), tokens.tolist()):
            if weight >= need:
                break
            group = groups.setdefault((k, 0 if k == 1 else (t >> 17) % parts), [])
            group.append(t)
            weight += len(group) >= k
        for (k, part), group in groups.items():
            found += group if k == 1 else [hash((level, k, part, c)) for c in combinations(sorted(group), k)]
    return np.unique(np.array(found, np.int64))


def index_entries(sets: DataFrame, like: Similarity) -> DataFrame:
    """``entry``, ``rep``, ``n`` and ``alone`` (n-grams in no other set) for every index entry of the ``sets``.

    A partner that is no smaller can lack fewer n-grams, so a shorter prefix finds
    it; ``near`` marks the entries of that one. A pair needs only to be compared
    under an entry that is near for the smaller set, or for both if they are equal in size.
    """
    tokens = sets.select("rep", F.explode("tokens").alias("token"))
    often = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    # One number holds both what orders an n-gram and most of its hash, which halves the bytes to gather.
    power = F.length(F.bin(F.col("often") - 1)).cast("long")
    ranked = often.select("token", F.shiftleft(power, 57).bitwiseOR(F.shiftrightunsigned("token", 7)).alias("ranked"))
    shared = tokens.join(ranked, "token").groupBy("rep").agg(F.sort_array(F.collect_list("ranked")).alias("shared"))
    known = shared.join(sets.select("rep", "n"), "rep").select("rep", "n", "shared")

    def run(batches):
        for batch in batches:
            rows = []
            for r, n, shared in zip(*(c.to_pylist() for c in batch.columns)):
                alone, tokens = n - len(shared), np.array(shared)
                far = prefix_entries(n, like.missing(n), alone, tokens, like)
                near = np.isin(far, prefix_entries(n, like.missing_in_larger(n), alone, tokens, like))
                rows.append((r, n, alone, [{"entry": e, "near": x} for e, x in zip(far.tolist(), near.tolist())]))
            kinds = [pa.int64()] * 3 + [pa.list_(pa.struct([("entry", pa.int64()), ("near", pa.bool_())]))]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], kind) for i, kind in enumerate(kinds)], ["rep", "n", "alone", "entries"])

    made = known.mapInArrow(run, "rep long, n long, alone long, entries array<struct<entry:long,near:boolean>>")
    return made.select(F.explode("entries").alias("e"), "rep", "n", "alone").select("e.*", "rep", "n", "alone")


def verified(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole sets are similar enough."""

    def side(x: str) -> DataFrame:
        """The sets on one side of the pairs; only these are shuffled, if they are few enough to say which."""
        picked = sets.join(sent_if_few(pairs.select(F.col(x).alias("rep")).distinct()), "rep", "left_semi")
        return picked.select(F.col("rep").alias(x), F.col("tokens").alias(f"tokens_{x}"))

    left, right = side("a"), side("b")
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.join(left, "a").join(right, "b").where(shared * (100 + like.percent) >= like.percent * (F.size("tokens_a") + F.size("tokens_b"))).select("a", "b")


def link_sets(entries: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """``node`` and ``component`` of all sets that are linked with another one."""
    groups = materialize(entries.select(F.col("rep").alias("node"), F.col("rep").alias("component")).distinct())

    def join_up(pairs: DataFrame) -> DataFrame:
        """The groups after verifying ``pairs`` and joining the groups of those that hold."""
        links = verified(pairs, sets, like)
        of = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}"))
        joined = connected_components(links.join(of("a"), "a").join(of("b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
        joined = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
        return materialize(groups.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component")))

    for k in range(STAR_ROUNDS + 1):
        members = entries.join(sent_if_few(groups), entries["rep"] == groups["node"]).drop("node")
        open_entries = members.groupBy("entry").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.min(F.struct("alone", F.xxhash64("rep", F.lit(k)).alias("turn"), "rep", "n", "component")).alias("star")).where("least < most")
        if k < STAR_ROUNDS:
            sides = members.where("near").join(open_entries, "entry").where(F.col("component") != F.col("star.component"))
            sides = sides.select(F.col("rep").alias("a"), "n", "alone", F.col("star.rep").alias("b"), F.col("star.n").alias("m"), F.col("star.alone").alias("other"))
        else:
            # In a pair between groups, one side at least is outside the entry's largest group.
            counts = members.groupBy("entry", "component").count().groupBy("entry")
            largest = counts.agg(F.max(F.struct("count", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("of")).where("of > 1")
            left = members.join(largest.drop("of"), "entry").where(F.col("component") != F.col("largest"))
            right = members.select("entry", F.col("rep").alias("b"), F.col("n").alias("m"), F.col("alone").alias("other"), F.col("component").alias("of_b"), F.col("near").alias("near_b"))
            near = F.when(F.col("n") < F.col("m"), F.col("near")).when(F.col("n") > F.col("m"), F.col("near_b")).otherwise(F.col("near") & F.col("near_b"))
            sides = left.join(right, "entry").where((F.col("component") != F.col("of_b")) & near & like.possible(F.col("n"), F.col("alone"), F.col("m"), F.col("other")))
            sides = sides.select(F.col("rep").alias("a"), "n", "alone", "b", "m", "other")
        possible = sides.where(like.possible(F.col("n"), F.col("alone"), F.col("m"), F.col("other")))
        if k == STAR_ROUNDS:  # a star stays on its side, so that few sets are on that side
            possible = possible.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        groups = join_up(materialize(possible.select("a", "b").distinct()))
    return groups


def similar_groups(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Groups of texts linked by similar sets of word n-grams, directly or through others.

    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id`` (the smallest
    ``doc_id`` of the group) for every row. Words are split at white space, and A-Z
    count as a-z. A text with fewer words than an n-gram is one n-gram. Texts
    without words, and NULL ones, are linked with nothing. Ids must be integers;
    repeated rows are copies of each other.
    """
    sets = materialize(describe_sets(docs, like))
    classes = materialize(sets.where("n > 0").groupBy("high", "half", "n").agg(F.min("doc_id").alias("rep")))
    able = materialize(with_partners(sets, classes, like))
    # What the ruled-out sets shared no longer counts, which rules out more.
    able = materialize(with_partners(sets.join(sent_if_few(able.select("high")), "high", "left_semi"), able, like))
    texts = docs.select("doc_id", "text").join(sent_if_few(able.select(F.col("rep").alias("doc_id"))), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    known = materialize(full_sets(texts, like).select(F.col("doc_id").alias("rep"), F.size("tokens").cast("long").alias("n"), "tokens"))
    groups = link_sets(materialize(index_entries(known, like)), known, like)
    joined = classes.join(groups, classes["rep"] == groups["node"], "left").select("high", "half", "n", F.coalesce("component", "rep").alias("component"))
    return sets.select("doc_id", "n", "high", "half").join(joined, ["high", "half", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(documents(spark, folder), Similarity(words=3, percent=90))
