"""Near duplicates: documents whose sets of word shingles have a high Jaccard
similarity, found exactly by a grouped prefix join.

Two similar sets must share one of their rarest shingles, the prefix. The steps:

1. Documents with the same words are one text from here on.
2. Shingles are counted over all texts. One that occurs in a single text can't be
   shared, so texts with too many of those are done.
3. Texts with the same prefix and size form a group, and prefix shingles pair
   groups up. Pairs whose sizes differ too much are left out.
4. Members of a pair are compared by their whole sets.

Large families of copies would give all pairs of their members. So each group
first meets only a few others per shingle, which joins most of a family, and then
every pair is checked that isn't in one component yet. Components are therefore the
same as if all pairs had been compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from trigrove.llm.columns import without
from trigrove.llm.components import connected_components
from trigrove.llm.memory import release_memory
from trigrove.session import materialize, materialize_counted

WORDS = 5
PERCENT = 75
# Groups per shingle that all others meet first.
MEETINGS = 16
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# A shingle is a hash of 54 bits. Its highest bits name the bucket that counts it,
# at least 6 of them, so 6 bytes hold the rest.
TOKEN_BITS, REST_BYTES = 54, 6
BUCKET_SHINGLES = 2_000_000
# Bytes and texts that are shingled at a time; a text's number takes 10 bits.
BATCH_BYTES, BATCH_TEXTS = 1_000_000, 1_000
PARITY_BINS = 1024

_random = np.random.default_rng(5)
_BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C17
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Sets of shingle hashes for many texts at a time. A word's hash is a sum over
    its bytes times powers of an odd number, so all words come from running sums."""

    def __init__(self, words: int = WORDS):
        self.words = words
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 2 * BATCH_BYTES)
            self.powers = np.cumprod(np.full(size, _STEP, np.uint64))
            self.inverses = np.cumprod(np.full(size, pow(_STEP, -1, 2**64), np.uint64))

    def sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles of up to ``BATCH_TEXTS`` lower-case texts, sorted within
        each text, and the number of the text that each belongs to."""
        data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        self._grow(len(data))
        space = _SPACES[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        if not len(starts):
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_CODES[data] * self.powers[: len(data)])))
        word = _mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
        text = np.searchsorted(borders, starts, "right") - 1
        firsts = np.flatnonzero(np.diff(text, prepend=-1))
        counts = np.diff(np.append(firsts, len(text)))
        # A text with fewer words is one shingle of all of them.
        length = np.minimum(counts, self.words)
        begin = np.concatenate((np.flatnonzero(text[: 1 - self.words or None] == text[self.words - 1 :]), firsts[length < self.words]))
        size = np.concatenate((np.full(len(begin) - (length < self.words).sum(), self.words), length[length < self.words]))
        h = size.astype(np.uint64)
        for i in range(self.words):
            here = word[np.minimum(begin + i, len(word) - 1)]
            h = h * np.uint64(0xD6E8FEB86659FD93) + np.where(i < size, here, np.uint64(0))
        keys = (text[begin].astype(np.uint64) << np.uint64(TOKEN_BITS)) | (_mixed(h) >> np.uint64(64 - TOKEN_BITS))
        keys = np.unique(keys)
        return keys & np.uint64((1 << TOKEN_BITS) - 1), (keys >> np.uint64(TOKEN_BITS)).astype(np.int64)


def _word_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and number of the words of each text, in order."""
    for batch in batches:
        digests, counts = [], []
        # One text at a time: all words of a batch take ten times its memory.
        for text in batch[1].cast(pa.binary()):
            words = (text.as_py() or b"").translate(LOWER).split()
            digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
            counts.append(len(words))
        yield pa.record_batch([batch[0], pa.array(digests, pa.binary()), pa.array(counts, pa.int64())], ["id", "digest", "words"])
    release_memory()


SENT = "bucket int, ids binary, sizes binary, counts binary, shingles binary"
SHARED = "id long, n int, shingle long, texts int"


def _bucketed(ids: np.ndarray, shingles: np.ndarray, text: np.ndarray, bits: int) -> pa.RecordBatch:
    """A row per bucket: its texts, their set sizes, how many shingles each has in the
    bucket, and those. A negative bucket lists the texts themselves."""
    sizes = np.bincount(text, minlength=len(ids)).astype(np.int32)
    bucket = (shingles >> np.uint64(TOKEN_BITS - bits)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    part, first, count = np.unique(bucket[order] * len(ids) + text[order], return_index=True, return_counts=True)
    rest = shingles[order].view(np.uint8).reshape(-1, 8)[:, :REST_BYTES]
    rows = [(-1 - int(ids[0]) % (1 << bits), ids.tobytes(), sizes.tobytes(), b"", b"")]
    borders = np.flatnonzero(np.diff(part // len(ids), prepend=-1, append=-1))
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        own = part[a:b] % len(ids)
        end = first[b] if b < len(part) else len(order)
        rows.append((int(part[a] // len(ids)), ids[own].tobytes(), sizes[own].tobytes(), count[a:b].astype(np.int32).tobytes(), rest[first[a] : end].tobytes()))
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int32(), *[pa.binary()] * 4), strict=True)], ["bucket", "ids", "sizes", "counts", "shingles"])


def _shared_in_bucket(table: pa.Table, bits: int) -> pa.Table:
    """The shingles of one bucket that several texts have, a row per text."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    ids, sizes, bucket = joined("ids", np.int64), joined("sizes", np.int32), table["bucket"][0].as_py()
    if bucket < 0:
        nothing = pa.nulls(len(ids), pa.int64())
        return pa.table({"id": ids, "n": sizes, "shingle": nothing, "texts": nothing.cast(pa.int32())})
    rest = joined("shingles", np.uint8).reshape(-1, REST_BYTES)
    shingles = np.zeros((len(rest), 8), np.uint8)
    shingles[:, :REST_BYTES] = rest
    # The low bits of the bucket number may be among the bytes that were sent.
    known = np.int64((1 << (TOKEN_BITS - bits)) - 1)
    shingles = (shingles.view(np.int64)[:, 0] & known) | np.int64(bucket << (TOKEN_BITS - bits))
    row = np.repeat(np.arange(len(ids)), joined("counts", np.int32))
    order = np.argsort(shingles)
    shingles, row = shingles[order], row[order]
    border = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1], [True])))
    texts = np.repeat(np.diff(border), np.diff(border))
    kept = texts > 1
    row = row[kept]
    return pa.table({"id": ids[row], "n": sizes[row], "shingle": shingles[kept], "texts": texts[kept].astype(np.int32)})


def shared_shingles(texts: DataFrame, words: int, bits: int) -> DataFrame:
    """For each text (``id``, ``text``): a row per shingle that other texts have too,
    and one without shingle. ``n`` is the size of the whole set."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, held = Shingler(words), []

        def flush() -> pa.RecordBatch:
            out = _bucketed(np.array([i for i, _ in held]), *shingler.sets([t for _, t in held]), bits)
            held.clear()
            return out

        size = 0
        for batch in batches:
            for key, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()), strict=True):
                held.append((key, (text.as_py() or b"").translate(LOWER)))
                size += len(held[-1][1])
                if size > BATCH_BYTES or len(held) == BATCH_TEXTS:
                    yield flush()
                    size = 0
        if held:
            yield flush()
        del shingler
        release_memory()

    def count(table: pa.Table) -> pa.Table:
        found = _shared_in_bucket(table, bits)
        release_memory()
        return found

    return texts.mapInArrow(send, SENT).groupBy("bucket").applyInArrow(count, SHARED)


def _needed(n: Column, percent: int) -> Column:
    """Shingles that a set of size ``n`` must share with a similar one."""
    return F.ceil(n * percent / 100).cast("int")


def _similar_size(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar."""
    of_a = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("of_a"))
    of_b = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    joined = pairs.join(of_a, "a").join(of_b, "b").withColumn("both", both)
    return joined.filter(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent).select("a", "b")


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _prefix_lists(prefixed: DataFrame) -> DataFrame:
    """The groups that have each prefix shingle: ``gid`` and ``shingle``. Shingles of one
    text alone pair nothing, and of those with the same groups one is kept."""
    lists = materialize(prefixed.select("gid", "texts", F.explode("prefix").alias("shingle")), "prefix-lists")
    named = [F.bit_xor(F.xxhash64(F.lit(seed), "gid")).alias(f"x{seed}") for seed in (1, 2)]
    alike = lists.groupBy("shingle").agg(F.sum("texts").alias("c"), *named).filter("c > 1")
    kept = alike.groupBy("c", "x1", "x2").agg(F.min("shingle").alias("shingle"))
    return materialize(lists.join(kept.select("shingle"), "shingle").select("gid", "shingle"), "distinct-lists")


@F.pandas_udf(ArrayType(LongType()))
def _parities(sets: pd.Series) -> pd.Series:
    """For each set, whether an odd number of shingles falls into each of 1024 bins.
    Two sets differ in at least as many shingles as their parities do in bins."""
    odd = [np.bincount(np.asarray(s, np.int64) % PARITY_BINS, minlength=PARITY_BINS) % 2 for s in sets]
    return pd.Series([np.packbits(o).view(np.int64) for o in odd])


def _may_link(percent: int) -> Column:
    """Whether sets x and y can be similar, by what they differ in for certain: the
    shingles that no other text has (``own``), and bins of different parity."""
    bins = F.zip_with("bins_x", "bins_y", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.col("own_x") + F.col("own_y") + F.aggregate(bins, F.lit(0), lambda a, b: a + b)
    return apart * (100 + percent) <= (F.col("n_x") + F.col("n_y")) * (100 - percent)


def _placed(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the ``component`` that ``links`` put them in, and ``who``: the
    smallest member of their group in that component."""
    parts = connected_components(links)
    placed = members.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = materialize(placed, "placed-members")
    who = placed.groupBy("gid", "component").agg(F.min("id").alias("who"))
    return materialize(placed.join(who, ["gid", "component"]), "placed-members")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the same texts as all links do."""
    prefix = F.slice("shingles", 1, F.size("shingles") - _needed(F.col("n"), percent) + 1)
    prefixed = sets.select("id", "n", prefix.alias("prefix"))
    named = prefixed.select("id", "n", F.xxhash64("prefix").alias("h"), F.hash("prefix").alias("g"))
    groups = named.groupBy("n", "h", "g").agg(F.min("id").alias("gid"), F.count(F.lit(1)).alias("texts"))
    members = materialize(named.join(groups, ["n", "h", "g"]).select("id", "gid", "n", "texts"), "prefix-groups")
    firsts = members.filter("id = gid").select("gid", "texts", F.col("gid").alias("id"))
    lists = _prefix_lists(prefixed.join(firsts, "id"))

    # Members meet the first of their group, and groups meet a few others per
    # shingle, as long as that connects many of them.
    own = members.filter("id != gid").select(*_ordered("id", "gid"))
    parts, links, turn = firsts.join(members, ["id", "gid"]).select("gid", F.col("id").alias("component"), F.col("id").alias("who"), "n"), None, 0
    while True:
        turn += 1
        subgroups = materialize(lists.join(parts, "gid"), "subgroups")
        order = F.xxhash64(F.lit(turn), "who", F.pmod("shingle", F.lit(MEETINGS)))
        first = F.struct(order.alias("h"), F.col("who").alias("met"), F.col("component").alias("other"), F.col("n").alias("m"))
        met = subgroups.groupBy("shingle").agg(F.min(first).alias("t")).select("shingle", "t.met", "t.other", "t.m")
        met = subgroups.join(met, "shingle").filter(
            (F.col("component") != F.col("other")) & _similar_size(F.col("n"), F.col("m"), percent)
        )
        pairs = met.select(*_ordered("who", "met")).distinct()
        found, new = materialize_counted(_verified(pairs.union(own) if turn == 1 else pairs, sets, percent), "links")
        links = links.union(found) if links else found
        placed = _placed(members, links) if new or turn == 1 else placed
        parts = placed.select("gid", "component", "who", "n").distinct()
        if new * 8 <= placed.select("component").distinct().count():
            break

    # All pairs of members that share a shingle, if they aren't connected yet. A pair
    # comes from the first shingle that both have, not from each one.
    lists = lists.groupBy("gid").agg(F.sort_array(F.collect_list("shingle")).alias("all"))
    lists = lists.select("gid", "all", F.posexplode("all").alias("at", "shingle"))
    lists = lists.select("gid", "shingle", F.slice("all", 1, "at").alias("before"))
    sketch = sets.select("id", (F.col("n") - F.size("shingles")).alias("own"), _parities("shingles").alias("bins"))
    listed = materialize(lists.join(placed.join(sketch, "id"), "gid"), "member-lists")
    x, y = (
        listed.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "n", "own", "bins", "before")])
        for side in "xy"
    )
    apart = (F.col("component_x") < F.col("component_y")) & _similar_size(F.col("n_x"), F.col("n_y"), percent)
    first = ~F.arrays_overlap("before_x", "before_y")
    pairs = x.join(y, (x["shingle"] == y["shingle"]) & apart & _may_link(percent) & first)
    return links.union(_verified(pairs.select(*_ordered("id_x", "id_y")), sets, percent))


def _by_row(source: DataFrame, words: int, percent: int) -> DataFrame:
    """Near duplicates where one key has several texts: rows are numbered first."""
    numbered = materialize(source.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    found = near_duplicates(numbered, "row", "text", words, percent).withColumnRenamed("doc_id", "row")
    found = materialize(found.join(numbered.select("row", "id"), "row"), "numbered-components")
    smallest = found.groupBy("component_id").agg(F.min("id").alias("smallest"))
    return found.join(smallest, "component_id").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.col("smallest")).alias("component_id")
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A set
    holds the distinct runs of ``words`` words, or the whole text if it has fewer.
    Two documents link when their Jaccard similarity is at least ``percent`` / 100;
    ``component_id`` is the smallest key that links lead to, or the own one. A text
    that is null or has no word has size 0 and no links. Rows without key have no
    component. Rows that repeat a key are documents of their own.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    digests = materialize(source.mapInArrow(_word_digests, "id long, digest binary, words long"), "word-digests")
    words_hash = F.xxhash64("digest")
    of_key = digests.filter("id is not null").groupBy("id").agg(F.min(words_hash).alias("a"), F.max(words_hash).alias("b"))
    if not of_key.filter("a != b").isEmpty():
        return _by_row(source, words, percent)
    texts = materialize(
        digests.filter("words > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first"), F.first("words").alias("words")), "distinct-texts"
    )
    total = texts.agg(F.sum("words")).first()[0] or 0
    bits = max(6, int(total // BUCKET_SHINGLES).bit_length())
    copies = materialize(
        digests.join(texts, "digest", "left").filter("first is null or id != first").select("id").distinct(), "copies"
    )
    shared = shared_shingles(without(source.filter("id is not null"), copies, "id"), words, bits)
    listed = F.collect_list(F.when(F.col("shingle").isNotNull(), F.struct("texts", "shingle"))).alias("found")
    sets = shared.groupBy("id").agg(F.max("n").alias("n"), listed)
    enough = F.size("found") >= _needed(F.col("n"), percent)
    rarest = F.transform(F.array_sort("found"), lambda s: s["shingle"])
    sets = materialize(sets.select("id", "n", F.when(enough, rarest).alias("shingles")), "shingle-sets")
    links = _links(sets.filter("shingles is not null and n > 0"), percent)
    parts = connected_components(links)
    found = texts.join(sets.select(F.col("id").alias("first"), "n"), "first").join(
        parts.withColumnRenamed("id", "first"), "first", "left"
    )
    found = found.select("digest", F.col("n").alias("size"), F.coalesce("component", "first").alias("component"))
    usable = F.col("id").isNotNull()
    return digests.join(found, "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"),
        F.when(usable, F.coalesce("component", "id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``docs`` without the rows that another one of their component stands for: the
    one with the smallest key stays. Columns are unchanged. A key with several rows
    goes only if all of them have a smaller key in their component."""
    found = near_duplicates(docs, key, text, words, percent).filter("doc_id is not null")
    found = found.groupBy("doc_id").agg(F.max("component_id").alias("component_id")).filter("doc_id != component_id")
    return without(docs, materialize(found.select(F.col("doc_id").alias(key)), "near-copies"), key)
