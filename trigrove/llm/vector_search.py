"""Exact search for the vectors with the highest inner products, by MaxScore.

Each component is a term: a vector is in the term's posting list with its value,
and a query bounds what any vector can gain from a term by the largest and
smallest value in the list. Terms are taken by falling bound. As long as a
vector absent from the terms so far could still reach the query's current k-th
score, terms are essential and their lists are traversed. After that, the other
terms are probed only for vectors that can still compete. Results of all shards
are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigrove.session import materialize

# Vectors in a shard of the candidates, and queries that meet a shard at a time.
SHARD_ROWS = 8192
QUERY_ROWS = 256
HITS = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component as 64-bit integers; null for a
    vector that is null or has a null, infinite or undefined component."""
    parts = vector.cast("array<double>")
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(parts, lambda x: F.floor(x * scale).cast("long")))


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    """One row per component; missing components are zero."""
    out = np.zeros((width, len(vectors)), np.int64)
    for i, vector in enumerate(vectors):
        out[: len(vector), i] = vector
    return out


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ties go to smaller ids."""
    if len(ids) > k:
        cut = np.partition(scores, len(ids) - k)[len(ids) - k]
        at = np.flatnonzero(scores >= cut)
        return at[np.lexsort((ids[at], -scores[at]))[:k]]
    return np.lexsort((ids, -scores))


def search_shard(
    query: np.ndarray, ids: np.ndarray, lists: np.ndarray, high: np.ndarray, low: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` ids and scores of one shard. ``lists`` has a row per term with
    the value of each vector; ``high`` and ``low`` are its extremes."""
    gain = np.maximum(query * high, query * low)
    spread = gain - np.minimum(query * high, query * low)
    terms = np.argsort(-spread, kind="stable")
    rest = np.append(np.cumsum(gain[terms][::-1])[::-1], 0)
    # The first vectors, scored in full, give a k-th score to beat.
    first = query @ lists[:, : 4 * k]
    floor = np.partition(first, -k)[-k] if len(first) >= k else None
    alive, scores, done = None, np.zeros(len(ids), np.int64), 0
    for done, term in enumerate(terms):
        if floor is not None and done and done % 8 == 0:
            # Ties with the k-th score stay: their ids may be smaller.
            able = scores + rest[done] >= floor
            if able.sum() < len(able) // 2:
                alive = np.flatnonzero(able) if alive is None else alive[able]
                scores = scores[able]
        column = lists[term] if alive is None else lists[term][alive]
        scores = scores + query[term] * column
    found = ids if alive is None else ids[alive]
    at = _best(found, scores, k)
    return found[at], scores[at]


def top_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the highest
    inner products: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components are turned into integers (see ``quantised``), so scores are exact
    while they fit 64 bits. Ties go to the smaller key. Missing components of a
    shorter vector are zero. Rows without a key or with an unusable vector take no
    part. A row never finds its own key; other repeats of a key count as rows.
    """
    rows = materialize(
        vectors.select(
            F.col(key).alias("id"), quantised(F.col(vector)).alias("parts"), is_query.alias("asks")
        ).filter("id is not null and parts is not null"),
        "integer-vectors",
    )
    size = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("queries"), F.max(F.size("parts")).alias("width")
    ).first()
    width, blocks = size["width"] or 0, -(-size["queries"] // QUERY_ROWS)
    shards = -(-size["n"] // SHARD_ROWS)

    def packed(df: DataFrame, name: str, parts: int) -> DataFrame:
        """Rows in ``parts`` groups of about equal size."""
        group = F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))).cast("int")
        return df.groupBy(group.alias(name)).agg(
            F.collect_list("id").alias(f"{name}_ids"), F.collect_list("parts").alias(f"{name}_parts")
        )

    # Each block of queries meets each shard once: rows here are whole blocks. The queries
    # are copied for every shard, as they are fewer; the shards move once.
    stored = packed(rows, "shard", shards)
    asked = packed(rows.filter("asks"), "block", blocks).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(max(shards, 1) - 1)))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in batch.schema.names}
                ids, lists = np.array(row["shard_ids"]), _matrix(row["shard_parts"], width)
                high, low = lists.max(1), lists.min(1)
                for query_id, parts in zip(row["block_ids"], row["block_parts"], strict=True):
                    query = _matrix([parts], width)[:, 0]
                    # One more than asked for: the query itself may be among them.
                    own = int((ids == query_id).sum())
                    found, scores = search_shard(query, ids, lists, high, low, k + own)
                    other = found != query_id
                    found, scores = found[other][:k], scores[other][:k]
                    yield pa.record_batch(
                        {"query_id": np.full(len(found), query_id), "vec_id": found, "score": scores}
                    )

    # The copies of the queries outgrow the memory of the driver long before the vectors
    # do, so neither side is broadcast, however small it looks before it is copied.
    hits = stored.join(asked.hint("merge"), "shard").select("block_ids", "block_parts", "shard_ids", "shard_parts")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.mapInArrow(search, HITS).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
