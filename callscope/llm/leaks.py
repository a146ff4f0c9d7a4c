"""Find benchmark passages in a corpus, copied or edited: rare word pairs as seeds, then Smith-Waterman alignment.

Every mismatch or gap of an alignment costs 1 and parts at most one pair of
neighbouring words.  A passage that scores enough so keeps a known number of an
item's pairs, and cannot lack all of a set that is larger than what it may lose.
The rarest pairs make up that set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm import hashing

#: Words of a seed.
GRAM = 2
#: Items of fewer words match only a document of just these words.
LEAST_WORDS = 3
#: Benchmark text sent to every task at once, in characters; a larger benchmark is searched for in several blocks.
BLOCK_CHARS = 8_000_000


class Items:
    """Hashed words and seeds of some benchmark items."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids = ids
        self.words, self.bounds = hashing.word_hashes(
            *hashing.text_bytes(pa.array(texts, pa.string())), hashing.IS_MARK)
        self.grams, self.gram_bounds = hashing.shingle_hashes(self.words, self.bounds, GRAM)
        self.known = np.unique(self.grams)
        self.seeds = self.owners = self.places = None

    def choose_seeds(self, counts: np.ndarray, least: float) -> None:
        """Pick the rarest pairs of every item, so many that each passage scoring ``least`` holds one of them.

        ``counts`` has the corpus count of each of ``known``.
        """
        rarity, picked = counts[np.searchsorted(self.known, self.grams)], [np.zeros(0, dtype=np.int64)]
        for first, last, size in zip(self.gram_bounds, self.gram_bounds[1:], np.diff(self.bounds)):
            shared = max(1, math.ceil(least * size) - 1)
            picked.append(first + np.argsort(rarity[first:last], kind="stable")[:max(0, last - first - shared + 1)])
        picked = np.concatenate(picked)
        picked = picked[np.argsort(self.grams[picked], kind="stable")]
        self.seeds = self.grams[picked]
        self.owners = np.searchsorted(self.gram_bounds, picked, side="right") - 1
        self.places = picked - self.gram_bounds[self.owners]

    def of(self, item: int) -> np.ndarray:
        return self.words[self.bounds[item]:self.bounds[item + 1]]


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment (match 1, mismatch and gap -1): its score and the place behind its last passage word."""
    places = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    for word in item:
        scores = np.maximum(row - 1, 0)
        scores[1:] = np.maximum(scores[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(scores + places) - places
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _leaks_in(words: np.ndarray, grams: np.ndarray, items: Items, least: float) -> Iterator[tuple]:
    """``item, score, first word, last word`` of every passage that aligns with an item."""
    low, high = np.searchsorted(items.seeds, grams), np.searchsorted(items.seeds, grams, side="right")
    hits = np.flatnonzero(high > low)
    if not len(hits):
        return
    spans = high[hits] - low[hits]
    at = np.repeat(hits, spans)
    seeds = np.repeat(low[hits], spans) + np.arange(len(at)) - np.repeat(np.cumsum(spans) - spans, spans)
    owners = items.owners[seeds]
    starts = at - items.places[seeds]  # where the item would begin
    last = (-1, -1)
    for owner, start in sorted(set(zip(owners.tolist(), starts.tolist()))):
        item = items.of(owner)
        if len(item) < LEAST_WORDS and len(words) != len(item):
            continue
        if owner == last[0] and start < last[1]:  # lies in the passage searched just now
            continue
        slack = len(item) // 2 + 2
        first = max(0, start - slack)
        passage = words[first:start + 2 * len(item) + slack]
        last = (owner, start + len(item))
        if np.isin(passage, item).sum() < least * len(item):
            continue
        score, end = align(passage, item)
        if score >= least * len(item):
            _, back = align(passage[:end][::-1], item[::-1])
            yield owner, score / len(item), first + end - back, first + end - 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that align with items of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id, item_id, score, first_word, last_word``: the best passage
    of each document and item whose alignment score is at least ``least`` of
    the item's words.  Words are compared in lower case and end at ASCII punctuation.  Documents and
    items without words match nothing, and an item of fewer than three words
    only a document of just these words.  Repeated rows are reported one by
    one.  Every document is read twice for each block of the benchmark: to
    count its n-grams, and to find and align the seeds.
    """
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    items = benchmark.select("item_id", F.lower("text").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    found = [_find_block(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i), least)
             for i in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _find_block(docs: DataFrame, block: DataFrame, least: float) -> DataFrame:
    rows = block.collect()  # about BLOCK_CHARS characters
    items = Items([r.item_id for r in rows], [r.text for r in rows])

    def hashed(column: pa.Array) -> Iterator[tuple]:
        data, bounds = hashing.text_bytes(column)
        for first, last in hashing.blocks(bounds, 1 << 19):
            words, places = hashing.word_hashes(data[bounds[first]:bounds[last]],
                                                bounds[first:last + 1] - bounds[first], hashing.IS_MARK)
            yield first, words, places, *hashing.shingle_hashes(words, places, GRAM)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(items.known), dtype=np.int64)
        for batch in batches:
            for _, _, _, grams, _ in hashed(batch["text"]):
                places = np.searchsorted(items.known, grams)
                places[places == len(items.known)] = 0
                totals += np.bincount(places[items.known[places] == grams], minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"gram": seen, "n": totals[seen]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for first, words, places, grams, gram_places in hashed(batch["text"]):
                marked = np.isin(grams, items.seeds)
                for row in np.unique(np.searchsorted(gram_places, np.flatnonzero(marked), side="right") - 1):
                    best: dict[int, tuple] = {}
                    for item, *passage in _leaks_in(words[places[row]:places[row + 1]],
                                                    grams[gram_places[row]:gram_places[row + 1]], items, least):
                        if item not in best or passage[0] > best[item][0]:
                            best[item] = tuple(passage)
                    out += [(first + int(row), items.ids[i], *p) for i, p in best.items()]
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(columns[0], pa.int64())),
                "item_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64()),
                "first_word": pa.array(columns[3], pa.int64()), "last_word": pa.array(columns[4], pa.int64())})

    counts = np.zeros(len(items.known), dtype=np.int64)
    if len(counts):
        for row in docs.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
            counts[row.gram] = row.n
    items.choose_seeds(counts, least)
    return docs.mapInArrow(search, "doc_id long, item_id long, score double, first_word long, last_word long")
