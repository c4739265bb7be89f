"""Exact top-k search with BM25 over a sharded inverted index.

Each shard indexes a run of documents, in small blocks of similar ones.  For every term
the largest weight in each block is known, so the sum over a query's terms bounds the
scores in a block.  As in block-max WAND, blocks whose bound can't reach the k-th best
score so far are skipped.

A query is a whole text, whose frequent words occur in most documents.  So many queries
are taken at once, and the frequent words' part of the scores in a block is a product of
matrices, in single precision; rarer terms are added from their postings.  Documents that
may be among the best within the rounding error are then scored in full precision, term
by term.  Weights come from statistics of the whole collection, so that the shards' results
can be merged exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.shingles import NOT_ALPHANUMERIC, text_words
from shelfmart.session import materialize, new_run_dir

K1, B = 1.2, 0.75

# Limits of a shard: documents and postings.
SHARD_DOCS, SHARD_POSTINGS = 1 << 14, 1 << 23

# Documents in a block, and the blocks that are scored first to know a mark for the others.
BLOCK_DOCS, FIRST_BLOCKS = 64, 2

# Terms in one of so many documents of a shard are common, up to a number that bounds the matrix.
COMMON_EVERY, COMMON_TERMS = 20, 1 << 10

# Most terms of queries sent to the shards at once, and queries scored at once.
QUERY_BLOCK = 1 << 21
QUERY_ROWS = 256

_FOUND = "query_id long, doc_id long, score double"
_RANKED = "query_id long, rank int, doc_id long, score double"
_INDEX = ["ids", "lengths", "terms", "starts", "docs", "counts"]


def _document_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Distinct terms of each text, how often each occurs, and the text's length.

    Terms are runs of letters and digits, A-Z in lower case, as 64-bit hashes."""
    for words, bounds in text_words(texts, NOT_ALPHANUMERIC):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            terms, counts = np.unique(words[a:b], return_counts=True)
            yield terms, counts, int(b - a)


def build_index(docs: DataFrame) -> DataFrame:
    """Index ``docs`` (``id``, a long, and ``text``): a row of arrays per shard."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            # Texts with the same most frequent word, mostly of one language, and of similar length lie together.
            order = np.lexsort((lengths, [terms[np.argmax(counts)] for terms, counts in found]))
            ids[:], lengths[:], found[:] = ([x[i] for i in order] for x in (ids, lengths, found))
            docs = np.repeat(np.arange(len(ids), dtype=np.int32), [len(terms) for terms, _ in found])
            terms = np.concatenate([terms for terms, _ in found])
            counts = np.concatenate([counts for _, counts in found]).astype(np.int32)
            order = np.argsort(terms, kind="stable")
            terms, starts = np.unique(terms[order], return_index=True)
            arrays = [np.array(ids, np.int64), np.array(lengths, np.int64), terms,
                      np.append(starts, len(order)).astype(np.int64), docs[order], counts[order]]
            return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=_INDEX)

        for batch in batches:
            for doc, (terms, counts, length) in zip(batch.column(0).to_pylist(), _document_terms(batch.column(1)), strict=True):
                if length == 0:
                    continue
                ids.append(doc)
                lengths.append(length)
                found.append((terms, counts))
                size += len(terms)
                if len(ids) >= SHARD_DOCS or size >= SHARD_POSTINGS:
                    yield shard()
                    ids, lengths, found, size = [], [], [], 0
        if ids:
            yield shard()

    return materialize(docs.where("id is not null").select("id", "text")
                           .mapInArrow(index, ", ".join(f"{name} binary" for name in _INDEX)), "search-index")


def query_terms(queries: DataFrame, index: DataFrame) -> DataFrame:
    """All terms of each query text: ``query_id``, ``term`` and ``weight``, which is the
    term's count in the text times its inverse document frequency."""
    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, starts in zip(batch.column(0), batch.column(1), strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(terms.as_py(), np.int64)), pa.array(np.diff(np.frombuffer(starts.as_py(), np.int64)))],
                    names=["term", "n"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, (terms, counts, length) in zip(batch.column(0).to_pylist(), _document_terms(batch.column(1)), strict=True):
                if length:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(terms), query, np.int64)), pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int64))],
                        names=["query_id", "term", "count"])

    total = index.agg(F.coalesce(F.sum(F.length("ids") / 8), F.lit(0.0))).first()[0]
    used = materialize(queries.where("id is not null").select("id", "text").mapInArrow(split, "query_id long, term long, count long"),
                       "query-words")
    frequency = (index.select("terms", "starts").mapInArrow(count_shard, "term long, n long")
                      .groupBy("term").agg(F.sum("n").alias("n")))
    idf = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    return used.join(frequency, "term").select("query_id", "term", (F.col("count") * idf).alias("weight"))


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of runs that begin at ``starts``, one run after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class ShardSearcher:
    """One shard's index: by term to find the best documents, by document to score them."""

    def __init__(self, arrays: list[bytes | pa.Buffer], mean_length: float):
        kinds = [np.int64, np.int64, np.int64, np.int64, np.int32, np.int32]
        self.ids, lengths, terms, self.starts, self.docs, counts = (
            np.frombuffer(a, kind) for a, kind in zip(arrays, kinds, strict=True))
        self.terms = terms.view(np.uint64)
        self.sizes = np.diff(self.starts)
        self.damping = K1 * (1 - B + B * lengths / mean_length)
        self.weights = counts * np.float32(K1 + 1) / (counts + self.damping.astype(np.float32)[self.docs])
        self.weights = self.weights.astype(np.float32)

        by_doc = np.argsort(self.docs, kind="stable")
        self.doc_terms = np.repeat(np.arange(len(terms), dtype=np.int32), self.sizes)[by_doc]
        self.doc_counts = counts[by_doc]
        self.doc_sizes = np.bincount(self.docs, minlength=len(self.ids))
        self.doc_starts = np.cumsum(self.doc_sizes) - self.doc_sizes

        common = np.argsort(-self.sizes, kind="stable")[:COMMON_TERMS]
        common = common[self.sizes[common] * COMMON_EVERY >= len(self.ids)]
        self.common_rows = np.full(len(terms), -1, np.int32)
        self.common_rows[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(self.ids)), np.float32)
        for row, term in enumerate(common):
            own = slice(self.starts[term], self.starts[term + 1])
            self.common[row, self.docs[own]] = self.weights[own]
        self.edges = np.append(np.arange(0, len(self.ids), BLOCK_DOCS), len(self.ids))
        self.common_most = np.maximum.reduceat(self.common, self.edges[:-1], axis=1)
        # The postings of a term in one block are a run, as they are in the order of documents.
        block = self.docs // BLOCK_DOCS
        new = np.diff(block, prepend=-1) != 0
        new[self.starts[:-1]] = True
        runs = np.flatnonzero(new)
        self.run_blocks, self.run_most = block[runs], np.maximum.reduceat(self.weights, runs)
        self.run_starts = np.searchsorted(runs, self.starts)
        # More than the relative error of a sum of so many products, all of them positive.
        self.slack = 4 * (len(common) + 8) * 2.0 ** -24
        self.factors = np.zeros(len(terms))
        # Pairs of a query and a block: those scored, and all.
        self.scored_blocks = self.all_blocks = 0

    def search(self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int,
               best: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ``k`` best of this shard's documents and the given ones, ties by
        id, and their scores.  A query's terms begin at its place in ``starts``."""
        found = []
        for first in range(0, len(best), QUERY_ROWS):
            edges = starts[first:first + QUERY_ROWS + 1]
            own = slice(edges[0], edges[-1])
            at = np.minimum(np.searchsorted(self.terms, terms[own]), len(self.terms) - 1)
            known = self.terms[at] == terms[own]
            at, factors = at[known], weights[own][known]
            query = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[known]
            rows = self.common_rows[at]
            common = rows >= 0
            asked = np.zeros((len(edges) - 1, len(self.common)), np.float32)
            asked[query[common], rows[common]] = factors[common]
            bounds = np.searchsorted(query, np.arange(len(edges)))
            rare = [(at[a:b][~common[a:b]], factors[a:b][~common[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            marks = np.array([known[-1] if len(known) == k else 0 for _, known in best[first:first + QUERY_ROWS]])
            scores = self._scores(asked, rare, marks, k)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                found.append(self._best(scores[i], at[a:b], factors[a:b], k, *best[first + i]))
        return found

    def _scores(self, asked: np.ndarray, rare: list[tuple[np.ndarray, np.ndarray]], marks: np.ndarray, k: int) -> np.ndarray:
        """Scores of all documents for each query, but for blocks that can't hold one of its ``k`` best.

        There a score lacks its common terms.  ``marks`` are scores that the best must reach."""
        scores = np.zeros((len(asked), len(self.ids)), np.float32)
        most = asked @ self.common_most
        for i, (at, factors) in enumerate(rare):
            sizes = self.sizes[at]
            places = _places(self.starts[at], sizes)
            scores[i] = np.bincount(self.docs[places], self.weights[places] * np.repeat(factors, sizes), len(self.ids))
            sizes = self.run_starts[at + 1] - self.run_starts[at]
            places = _places(self.run_starts[at], sizes)
            most[i] += np.bincount(self.run_blocks[places], self.run_most[places] * np.repeat(factors, sizes), most.shape[1])

        def add_common(wanted: np.ndarray) -> None:
            self.scored_blocks += int(wanted.sum())
            for block in np.flatnonzero(wanted.any(axis=0)):
                own, rows = slice(self.edges[block], self.edges[block + 1]), np.flatnonzero(wanted[:, block])
                if len(rows) == len(asked):
                    scores[:, own] += asked @ self.common[:, own]
                else:
                    scores[rows, own] += asked[rows] @ self.common[:, own]

        self.all_blocks += most.size
        first = np.zeros(most.shape, bool)
        np.put_along_axis(first, np.argsort(-most, axis=1)[:, :FIRST_BLOCKS], True, axis=1)
        add_common(first)
        if len(self.ids) >= k:
            marks = np.maximum(marks, np.partition(scores, -k, axis=1)[:, -k])
        add_common(~first & (most * (1 + self.slack) >= marks[:, None] * (1 - self.slack)))
        return scores

    def _best(self, scores: np.ndarray, at: np.ndarray, factors: np.ndarray, k: int,
              docs: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best documents by one query's ``scores`` with the given ones, scored in full precision."""
        near = np.flatnonzero(scores > (known[-1] * (1 - self.slack) if len(known) == k else 0))
        if len(near) > k:
            least = np.partition(scores[near], -k)[-k]
            near = near[scores[near] >= least * (1 - self.slack)]
        if not len(near):
            return docs, known
        sizes = self.doc_sizes[near]
        places = _places(self.doc_starts[near], sizes)
        counts = self.doc_counts[places]
        self.factors[at] = factors
        parts = self.factors[self.doc_terms[places]] * counts * (K1 + 1) / (counts + np.repeat(self.damping[near], sizes))
        self.factors[at] = 0
        docs = np.concatenate((docs, self.ids[near]))
        known = np.concatenate((known, np.bincount(np.repeat(np.arange(len(near)), sizes), parts)))
        top = np.lexsort((docs, -known))[:k]
        return docs[top], known[top]


def _mean_length(index: DataFrame) -> float:
    """Words per indexed document."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(x.as_py(), np.int64) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([int(x.sum()) for x in lengths]), pa.array([len(x) for x in lengths])],
                                             names=["words", "docs"])

    words, docs = index.select("lengths").mapInArrow(add, "words long, docs long").agg(F.sum("words"), F.sum("docs")).first()
    return words / docs if docs else 1.0


def _search_block(index: DataFrame, asked: pa.Table, mean_length: float, k: int, path: str) -> None:
    """Append the best documents for the queries in ``asked``, whose rows are in query order, to the table at ``path``."""
    ids = asked["query_id"].to_numpy()
    starts = np.append(np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)), len(ids))
    queries = index.sparkSession.sparkContext.broadcast(
        (ids[starts[:-1]], starts, asked["term"].to_numpy().view(np.uint64), asked["weight"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, terms, weights = queries.value
        # What the task's earlier shards gave is the mark for the next ones.
        best = [(np.zeros(0, np.int64), np.zeros(0))] * (len(starts) - 1)
        for batch in batches:
            for row in range(batch.num_rows):
                # No name keeps a shard's tables while the next one's are made.
                best = ShardSearcher([c[row].as_buffer() for c in batch.columns], mean_length).search(starts, terms, weights, k, best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, [len(docs) for docs, _ in best])),
             pa.array(np.concatenate([docs for docs, _ in best])), pa.array(np.concatenate([s for _, s in best]))],
            names=["query_id", "doc_id", "score"])

    found = index.select(*_INDEX).mapInArrow(run, _FOUND)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
          .select("query_id", "rank", "doc_id", "score").write.mode("append").parquet(path))
    queries.destroy()


def search(docs: DataFrame, queries: DataFrame, id_col: str, text_col: str, k: int = 10) -> DataFrame:
    """The ``k`` documents most like each query text: ``query_id``, ``rank``, ``doc_id``, ``score``.

    ``id_col`` and ``text_col`` name the same columns of both tables; ids are integers.
    A document that is also a query finds itself.  Ties go to the smaller id.  Null
    ids and texts without a word are neither found nor asked for.  Every term of a query
    text counts, as often as it occurs there.  Queries go to the shards in groups of
    bounded size; each group's results are written before the next one starts.
    """
    spark = docs.sparkSession
    docs, queries = (x.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) for x in (docs, queries))
    index = build_index(docs)
    mean_length = _mean_length(index)
    asked = materialize(query_terms(queries, index), "search-queries")
    blocks = -(-asked.count() // QUERY_BLOCK)
    path = new_run_dir(spark, "search-results")
    spark.createDataFrame([], _RANKED).write.parquet(path)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).sort("query_id", "term").toArrow()
        if part.num_rows:
            _search_block(index, part, mean_length, k, path)
    return spark.read.schema(_RANKED).parquet(path)
