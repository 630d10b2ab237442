"""Ranking all documents for each query text by the words they share.

Documents are restricted to the words of the queries. Those with the same word counts
and the same length factor are one class: grouped by hash, verified by their whole
counts, scored once for every query, and expanded to members in ascending ``doc_id``.
Queries are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from loomcast.llm.support import IS_WORD, RangeHasher
from loomcast.session import checkpoint_root

# A term is a run of ASCII letters and digits and of characters beyond ASCII.
BREAK = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Bytes of text hashed at once, and products held at once while scoring.
STEP_BYTES, STEP_PRODUCTS = 1 << 19, 1 << 21
# Terms of all queries of a block together.
BLOCK_TERMS = 200_000
TOP = 10


def term_steps(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the terms of texts and the text of each, in steps of bounded size. Long
    texts are cut between terms."""
    held: list[tuple[int, bytes]] = []

    def step():
        data = np.frombuffer(b" ".join([b"", *(p for _, p in held), b""]), np.uint8)
        word = IS_WORD[data]
        edge = np.flatnonzero(word[1:] != word[:-1]) + 1
        begins = np.cumsum([1] + [len(p) + 1 for _, p in held])
        owner = np.repeat([i for i, _ in held], np.diff(np.searchsorted(edge[::2], begins)))
        return RangeHasher(data).ranges(edge[::2], edge[1::2]), owner

    size = 0
    for i, text in enumerate(texts):
        data, at = (text or "").encode().translate(LOWER), 0
        while at < len(data):
            cut = BREAK.search(data, at + STEP_BYTES)
            end = cut.start() if cut else len(data)
            held.append((i, data[at:end]))
            size, at = size + end - at, end
            if size > STEP_BYTES:
                yield step()
                held, size = [], 0
    if held:
        yield step()


def text_terms(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    steps = list(term_steps(texts))
    if not steps:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*steps))


def query_blocks(queries: DataFrame) -> Iterator[tuple[list[Row], np.ndarray, np.ndarray]]:
    """Queries with terms, in blocks: rows, and the distinct (term, query) pairs by term."""
    held, terms, owners, total = [], [], [], 0
    for row in queries.toLocalIterator():
        own = np.unique(text_terms([row[1]])[0])
        if len(own):
            terms.append(own)
            owners.append(np.full(len(own), len(held)))
            held.append(row)
            total += len(own)
        if total >= BLOCK_TERMS:
            yield held, *_by_term(terms, owners)
            held, terms, owners, total = [], [], [], 0
    if held:
        yield held, *_by_term(terms, owners)


def _by_term(terms: list[np.ndarray], owners: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    terms, owners = np.concatenate(terms), np.concatenate(owners)
    order = np.argsort(terms, kind="stable")
    return terms[order], owners[order]


def count_terms(docs: DataFrame, vocabulary) -> DataFrame:
    """Number of terms ``n`` of each document and ``bag``: numbers of its terms in the
    vocabulary and how often each occurs, as 32-bit integers."""
    def run(batches):
        known = vocabulary.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            n, found = np.zeros(len(texts), np.int64), [np.empty(0, np.int64)]
            for terms, owner in term_steps(texts):
                n += np.bincount(owner, minlength=len(texts))
                place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                hit = known[place] == terms
                found.append(owner[hit] * len(known) + place[hit])
            keys, times = np.unique(np.concatenate(found), return_counts=True)
            edges = np.searchsorted(keys, np.arange(len(texts) + 1) * len(known))
            terms, times = (keys % len(known)).astype("<i4"), times.astype("<i4")
            bags = [terms[a:b].tobytes() + times[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(bags, pa.binary())], names=["doc_id", "n", "bag"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, bag binary")


def read_bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms and their numbers in bags, and the bag of each."""
    bags = [np.frombuffer(b.as_py(), "<i4").reshape(2, -1) for b in column]
    both = np.concatenate(bags, axis=1) if bags else np.empty((2, 0), np.int64)
    return both[0].astype(np.int64), both[1].astype(np.int64), np.repeat(np.arange(len(bags)), [b.shape[1] for b in bags])


def best_rows(query: np.ndarray, score: np.ndarray, first: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores of each query, equal ones by ``first``."""
    order = np.lexsort([first, -score, query])
    own = query[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < top]


def score_classes(classes: DataFrame, index, top: int) -> DataFrame:
    """The best classes of each query among those of every task."""
    def run(batches):
        edges, queries, weights = index.value
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, object)]
        count = int(queries.max()) + 1
        for batch in batches:
            terms, times, owner = read_bags(batch.column("bag"))
            m = batch.column("m").to_numpy()[owner]
            gain = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * m))
            spread = np.diff(edges)[terms]
            first, digest = batch.column("first").to_numpy(), np.array(batch.column("digest").to_pylist(), object)
            upto = np.cumsum(spread)
            start = 0
            while start < batch.num_rows:
                # As many whole classes as keep the products within bounds, one at least.
                a = np.searchsorted(owner, start)
                limit = (upto[a - 1] if a else 0) + STEP_PRODUCTS
                b = np.searchsorted(upto, limit, "right")
                stop = max(start + 1, min(int(owner[b]) if b < len(owner) else batch.num_rows, start + STEP_PRODUCTS // count + 1))
                b = np.searchsorted(owner, stop)
                n = spread[a:b]
                place = np.repeat(edges[terms[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                # Sums stay below 2**53, where doubles are exact.
                total = np.bincount(np.repeat(owner[a:b] - start, n) * count + queries[place], np.repeat(gain[a:b], n),
                                    (stop - start) * count).astype(np.int64)
                hit = np.flatnonzero(total)
                own = [hit % count, total[hit], first[start + hit // count], digest[start + hit // count]]
                best = [np.concatenate(x) for x in zip(best, own)]
                keep = best_rows(*best[:3], top)
                best, start = [x[keep] for x in best], stop
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in best[:3]), pa.array(best[3].tolist(), pa.string())],
                                         names=["query", "score", "first", "digest"])

    return classes.mapInArrow(run, "query long, score long, first long, digest string")


def rank_block(docs: DataFrame, rows: list[Row], terms: np.ndarray, owners: np.ndarray, top: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary, starts = np.unique(terms, return_index=True)
    folder = f"{checkpoint_root(spark)}/terms-{uuid.uuid4().hex}"
    count_terms(docs, spark.sparkContext.broadcast(vocabulary)).write.option("compression", "zstd").parquet(folder)
    bags = spark.read.parquet(folder).where("n > 0")

    def holders(batches):
        held = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            held += np.bincount(read_bags(batch.column(0))[0], minlength=len(held))
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["term", "docs"])

    n_docs, n_terms = bags.agg(F.count(F.lit(1)), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the block at most.
    for term, df in bags.select("bag").mapInArrow(holders, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    index = spark.sparkContext.broadcast((np.r_[starts, len(terms)], owners, weights))
    m = F.lit(10) + F.expr(f"(cast(90 * n as decimal(20, 0)) * {n_docs}L) div {n_terms or 1}L")
    bags = bags.where(F.length("bag") > 0).withColumn("m", m).withColumn("digest", F.sha2(F.concat("bag", F.encode(F.col("m").cast("string"), "UTF-8")), 256))
    # Grouped by hash and counts, so that only identical ones are one class.
    classes = bags.groupBy("digest", "m", "bag").agg(F.min("doc_id").cast("long").alias("first"))
    classes = classes.select("digest", "m", "bag", F.coalesce("first", F.lit((1 << 63) - 1)).alias("first"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "first", "digest")
    best = (score_classes(classes, index, top).withColumn("place", F.row_number().over(by_score))
            .where(F.col("place") <= top).select("query", "score", "digest").checkpoint())
    # At most ``top`` classes for each query of the block, and as many members of each.
    members = (bags.select("doc_id", "digest").join(F.broadcast(best.select("digest").distinct()), "digest")
               .withColumn("place", F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))))
               .where(F.col("place") <= top).drop("place"))
    by_rank = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.join(members, "digest").withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"query long, item_id {rows[0].kind}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each query text with a score above 0: ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``; equal scores by ascending ``doc_id``.

    A document's score adds up, over the query's distinct terms that it holds, the
    term's weight times a factor that grows with its occurrences and falls with the
    document's length. Queries and documents whose text is null or without terms take no
    part. Repeated rows are queries and documents of their own; documents without an id
    come last among equal scores.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    found = None
    for rows, terms, owners in query_blocks(queries.select("item_id", "text", F.lit(kind).alias("kind"))):
        block = rank_block(docs, rows, terms, owners, top).checkpoint()
        found = block if found is None else found.union(block)
    if found is None:
        id_kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {id_kind}, score long")
    return found
