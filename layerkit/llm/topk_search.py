"""Exact top-k search by exhaustive term-at-a-time accumulation.

Vectors are sparse rows of (term, weight).  Queries and candidates are dealt
into blocks of bounded size; every block of queries meets every block of
candidates once.  In such a pair the candidates are turned into postings, one
list per term; each query scatters its weight times the postings of its terms
into a dense array of scores, one per candidate.  Partition selection keeps the
best k of the block, and the blocks' winners are merged per query.

Defined results: vectors that are null, or hold a null or non-finite component,
take no part; vectors of different lengths are compared as if padded with
zeros; rows that repeat an id and vector count once; a query is never its own
candidate, whichever row repeats its id; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.tables import read_table, stored

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
SLICE_CELLS = 1 << 20


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, weights): each component x as floor(scale * x), computed as double."""
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return vectors.where(usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("weights"),
    )


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, and the row, term and weight of every non-zero component; rows by id."""
    table = table.sort_by("vec_id")
    lists = table.column("weights").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    weights = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    full = weights != 0
    return table.column("vec_id").to_numpy(), rows[full], terms[full], weights[full]


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query: query ids, candidate ids, scores."""
    query_ids, query_rows, query_terms, query_weights = _rows(queries)
    ids, rows, terms, weights = _rows(candidates)
    n_terms = 1 + max(query_terms.max(initial=0), terms.max(initial=0))
    # Doubles add integers exactly below 2^53; larger products use 64-bit integers.
    exact = np.abs(weights).max(initial=0) * np.abs(query_weights).max(initial=0) * n_terms < 2**53
    kind = np.float64 if exact else np.int64
    weights, query_weights = weights.astype(kind), query_weights.astype(kind)
    order = np.argsort(terms, kind="stable")
    bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
    postings = [(rows[order[a:b]], weights[order[a:b]]) for a, b in zip(bounds, bounds[1:])]
    postings = [(slice(None) if len(r) == len(ids) else r, w) for r, w in postings]
    limits = np.searchsorted(query_rows, np.arange(len(query_ids) + 1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    scores, lowest = np.empty(len(ids), kind), (-np.inf if exact else np.iinfo(np.int64).min)
    for q, query_id in enumerate(query_ids):
        scores[:] = 0
        for i in range(limits[q], limits[q + 1]):
            at, posted = postings[query_terms[i]]
            scores[at] += query_weights[i] * posted
        own = slice(*np.searchsorted(ids, [query_id, query_id + 1]))
        scores[own] = lowest
        n = min(k, len(ids) - (own.stop - own.start))
        if n <= 0:
            continue
        least = np.partition(scores, len(ids) - n)[len(ids) - n]
        above = np.flatnonzero(scores > least)
        level = np.flatnonzero(scores == least)[: n - len(above)]  # rows are in order of their ids
        best = np.concatenate([above, level])
        found.append((np.full(n, query_id), ids[best], scores[best].astype(np.int64)))
    return tuple(np.concatenate(x) if found else np.array([], np.int64) for x in (zip(*found) if found else ([], [], [])))


def search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best candidates of each query.

    Both frames hold (vec_id, weights) without repeated rows.  Blocks are dealt
    by a hash of the whole row, so a repeated id does not fill one block.
    """
    n_queries, n_candidates = queries.count(), candidates.count()
    query_blocks, blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n_candidates // CANDIDATE_BLOCK) or 1
    own = lambda n: F.pmod(F.xxhash64("vec_id", "weights"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", own(query_blocks).alias("query_block")).select("*", every(blocks).alias("block"))
    right = candidates.select("*", own(blocks).alias("block")).select("*", every(query_blocks).alias("query_block"))

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        found = best_of_block(a, b, k) if a.num_rows and b.num_rows else ([], [], [])
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    keys = ("query_block", "block")
    winners = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return winners.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best matches of every vector whose id is divisible by ``every``."""
    vectors = stored(quantised(read_table(spark, folder, "embeddings")).distinct(), "search-vectors")
    return search(vectors.where(F.col("vec_id") % every == 0), vectors, k)
