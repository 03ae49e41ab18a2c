"""Exact ranked search for words, with lists of documents ordered by impact.

Each document is reduced once to the counts of the terms that the queries ask
for. Blocks of documents then answer all queries on their own. In a block every
term has a list of its documents, the greatest impact first. A query reads its
lists from the top, and looks up each document it meets in all other lists. So
it knows the positions it has seen in every list, also those it has not read up
to yet. What no list has shown stands behind the unbroken run of seen positions
in each of them; once the impacts at the ends of these runs add up to less than
the k-th best score, nothing unseen can enter the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occuflow.llm.texts import slices
from occuflow.session import materialize

QUERY_CHARS = 4_000_000  # queries are answered in blocks of so much text, or one longer query
BLOCK_DOCUMENTS = 8192
FIRST_READ = 32  # positions read from each list at first; each further read is twice as deep
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split() if text else []


@dataclass(frozen=True)
class Statistics:
    """What scores need to know of the whole corpus: documents with a term, all their terms, and each term's weight."""

    documents: int
    length: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences of a term add to the score of a document with ``length`` terms."""
        relative = 50 + (50 * length * self.documents) // self.length
        return self.weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * relative))


class ImpactLists:
    """The lists of one block: for each term its documents, by falling impact."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, n_terms: int, n_documents: int):
        order = np.lexsort((document, -impact, term))
        self.document, self.impact, self.n_documents = document[order], impact[order], n_documents
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        # For direct access: where the entry of a term and document stands in its list.
        keys = term[order] * n_documents + self.document
        self.places = np.argsort(keys)
        self.keys = keys[self.places]

    def find(self, own_terms: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term and document the place of its entry, and whether there is one."""
        wanted = own_terms[:, None] * self.n_documents + documents[None, :]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.places[at], self.keys[at] == wanted

    def best(self, own_terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the k highest scores above 0, all that tie with the last included, and their scores."""
        starts, ends = self.starts[own_terms], self.starts[own_terms + 1]
        own_terms, starts, ends = own_terms[ends > starts], starts[ends > starts], ends[ends > starts]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        seen = np.zeros(offsets[-1], bool)  # positions of all lists of this query, one list after the other
        best_positions = np.zeros(len(own_terms), np.int64)  # how many positions are seen without a gap
        met = np.zeros(self.n_documents, bool)
        documents, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        read, depth = 0, FIRST_READ
        while read < (ends - starts).max(initial=0):
            fresh = np.unique(np.concatenate([self.document[min(a + read, b) : min(a + read + depth, b)] for a, b in zip(starts, ends)]))
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            places, found = self.find(own_terms, fresh)
            documents.append(fresh)
            scores.append(np.where(found, self.impact[places], 0).sum(axis=0))
            seen[(places - starts[:, None] + offsets[:-1, None])[found]] = True
            read, depth = read + depth, 2 * depth
            threshold = 0
            for i, size in enumerate(ends - starts):
                rest = seen[offsets[i] + best_positions[i] : offsets[i + 1]]
                best_positions[i] += len(rest) if rest.all() else rest.argmin()
                # A list that has been seen to its end holds no unseen document.
                threshold += self.impact[starts[i] + best_positions[i] - 1] if best_positions[i] < size else 0
            known = np.concatenate(scores)
            if len(known) >= k and threshold < np.partition(known, -k)[-k]:
                break
        found, known = np.concatenate(documents), np.concatenate(scores)
        least = np.partition(known, -k)[-k] if len(known) > k else 1
        chosen = known >= max(least, 1)
        return found[chosen], known[chosen]


def _counted(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms and the counts of those in the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text").to_pylist()):
                lengths, sizes, found, counts = [], [0], [], []
                for text in texts:
                    own = Counter(terms(text))
                    asked = own.keys() & vocabulary.keys()
                    lengths.append(own.total())
                    sizes.append(len(asked))
                    found += map(vocabulary.__getitem__, asked)
                    counts += map(own.__getitem__, asked)
                ends = pa.array(np.cumsum(sizes), pa.int32())
                columns = [
                    batch.column("id").slice(start, len(texts)),
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
                ]
                start += len(texts)
                yield pa.RecordBatch.from_arrays(columns, ["id", "length", "terms", "counts"])

    return documents.mapInArrow(count, "id long, length long, terms array<int>, counts array<long>")


def _statistics(counted: DataFrame, n_terms: int) -> Statistics:
    documents, length = counted.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    uses = np.zeros(n_terms, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        uses[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in uses.tolist()]
    return Statistics(documents, length or 1, np.array(weights, np.int64))


def _search(statistics: Statistics, queries: list[np.ndarray], k: int):
    """Answers all queries from the documents of one task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        ids, lengths = (table.column(c).to_numpy() for c in ("id", "length"))
        sizes = pc.list_value_length(table.column("terms")).to_numpy()
        term, count = (table.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        document = np.repeat(np.arange(len(ids)), sizes)
        impact = statistics.impacts(term, count, lengths[document])
        lists = ImpactLists(term, document, impact, len(statistics.weights), len(ids))
        for number, own_terms in enumerate(queries):
            found, scores = lists.best(own_terms, k)
            order = np.lexsort((ids[found], -scores))[:k]
            if len(order):
                columns = [np.full(len(order), number, np.int32), ids[found[order]], scores[order]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

    return search


def _answered(documents: DataFrame, queries: list[tuple[object, str | None]], id_type: str, k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    asked = [np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms(text)}), np.int64) for _, text in queries]
    counted = materialize(_counted(documents, vocabulary), "term_counts")
    statistics = _statistics(counted, len(vocabulary))
    n_blocks = statistics.documents // BLOCK_DOCUMENTS + 1
    blocks = counted.where((F.size("terms") > 0) & F.col("id").isNotNull()).repartition(n_blocks, "id")
    found = blocks.mapInArrow(_search(statistics, asked, k), "query int, doc_id long, score long")
    best_first = [F.col("score").desc(), "doc_id"]
    # Many blocks are merged in groups first, so that no task gets the answers of all of them.
    group = F.pmod(F.xxhash64("doc_id"), F.lit(math.isqrt(n_blocks)))
    merged = found.withColumn("place", F.row_number().over(Window.partitionBy("query", group).orderBy(*best_first))).where(F.col("place") <= k)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best_first))).where(F.col("rank") <= k)
    items = documents.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], f"query int, item_id {id_type}")
    return ranked.join(items, "query").select("item_id", "rank", "doc_id", "score")


def search(
    documents: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """For each query the ``k`` documents with the highest scores above 0: item_id, rank from 1, doc_id, score.

    Equal scores are ranked by document id. Frequencies and lengths are those of
    all documents, and every document can be found. Queries (item_column,
    ``text``) without terms, null ones included, find nothing; a repeated query
    is answered each time. Ids of documents are integers; repeated ones are
    ranked row by row. Documents without terms or without an id are never found.
    Empty tables give an empty result.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = queries.schema[item_column].dataType.simpleString()
    answers = documents.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    block, size = [], 0
    for item, text in queries.select(item_column, F.col("text").cast("string")).toLocalIterator():
        if block and size + len(text or "") > QUERY_CHARS:
            answers = answers.unionByName(_answered(rows, block, id_type, k))
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    return answers.unionByName(_answered(rows, block, id_type, k)) if block else answers
