"""Benchmark passages in documents, whole or lightly edited.

The CGK embedding reads a word sequence with a random walk: at each step it writes down
the word it stands on, and a random bit of that word decides whether it moves on. Two
sequences a few word edits apart soon walk in step again, so their outputs agree in most
places, and edit distance becomes Hamming distance. Locality-sensitive hashing then samples
a few output places per table; windows of a document that fall into an item's bucket in any
table are compared with the item word by word.

Windows start at anchor words, half of all words chosen by hash, in documents and items alike,
so a copy has windows that start where the item's do, and a short item has several. Every document is searched whole,
in the task that reads it, against an index of the benchmark. A benchmark too large for one
index is searched in several.

Words are case-insensitive for A to Z. Items without words match nothing. Null and empty texts
contain nothing. Equal items are each reported, and repeated rows each searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedocs.llm.batches import prepare_session
from pricedocs.llm.hashing import ASCII_LOWER, mix, word_hashes

# Edits, in words, that a copy may have for each word of the item.
MOST_EDITS = 0.2
SAMPLED_PLACES = 4
# Share of output places in which a copy within MOST_EDITS typically agrees with its item,
# and the chance to find one from a single anchor that the number of tables is chosen for.
AGREEING_PLACES = 0.7
TARGET_RECALL = 0.9
WALKS = 3
# Items per index: about 100 MB at 40 words each.
ITEMS_PER_INDEX = 50_000
# Words walked at once, so that the working arrays stay in the processor's cache.
CHUNK_WORDS = 60_000

Match = tuple[int, int, int, int]


def tables_needed(recall: float = TARGET_RECALL) -> int:
    return int(np.ceil(np.log(1 - recall) / np.log(1 - AGREEING_PLACES ** SAMPLED_PLACES)))


class PassageIndex:
    """Buckets of the items' windows, by length class and table."""

    def __init__(self, items: list[tuple[int, str]], most_edits: float = MOST_EDITS, seed: int = 5):
        self.most_edits = most_edits
        self.ids = [item_id for item_id, _ in items]
        self.words = [_words(text or "") for _, text in items]
        self.anchor = np.arange(1 << 16) % 2 == 0
        per_walk = -(-tables_needed() // WALKS)
        random = np.random.default_rng(seed)
        self.starts: list[np.ndarray] = []
        for words in self.words:
            # Windows of an item start within its first half, so that they stay mostly in it.
            half = words[:max(1, len(words) // 2)]
            if len(words) and not self.anchor[_low(half)].any():
                self.anchor[_low(half[:1])] = True
        for words in self.words:
            self.starts.append(np.flatnonzero(self.anchor[_low(words[:max(1, len(words) // 2)])])
                               if len(words) else np.zeros(0, np.int64))
        # (length class, walk) -> per table, the sampled places in order.
        classes = sorted({self._length_class(len(w) - s) for w, ss in zip(self.words, self.starts)
                          for s in ss})
        self.plans = [[(c, np.sort(random.permutation(max(1, int(1.5 * c)))[:SAMPLED_PLACES]))
                       for c in classes for _ in range(per_walk)] for _ in range(WALKS)]
        self.multipliers = [mix(random.integers(1, 1 << 62, int(1.5 * max(classes, default=1)) + 2)
                                .astype(np.uint64)) | np.uint64(1) for _ in range(WALKS)]
        self.buckets = [self._index(walk) for walk in range(WALKS)]

    @staticmethod
    def _length_class(length: int) -> int:
        """The largest power of two within the window, whose walk is sure to stay inside."""
        return 1 << max(0, int(length).bit_length() - 1)

    def _walk(self, walk: int, words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """Sampled outputs of the walks that start at ``at``, one key array per table."""
        plan, multipliers = self.plans[walk], self.multipliers[walk]
        keys = [np.zeros(len(at), np.uint64) for _ in plan]
        last = max((int(places[-1]) for _, places in plan), default=-1)
        at = at.copy()
        for step in range(last + 1):
            output = words[at]
            for key, (_, places) in zip(keys, plan, strict=True):
                if step in places:
                    key *= np.uint64(0x9E3779B97F4A7C15)
                    key += output
            at += ((output * multipliers[step]) >> np.uint64(63)).astype(np.int64)
        return [mix(key) for key in keys]

    def _index(self, walk: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per table: a bitmap of its keys, the sorted keys, and their items and starts."""
        owners = [(i, s) for i, starts in enumerate(self.starts) for s in starts]
        tail = int(1.5 * max((c for c, _ in self.plans[walk]), default=1)) + 2
        padded = [np.concatenate([w, np.zeros(tail, np.uint64)]) for w in self.words]
        offsets = np.cumsum([0, *map(len, padded)])
        joined = np.concatenate(padded) if padded else np.zeros(0, np.uint64)
        at = np.array([offsets[i] + s for i, s in owners], np.int64)
        size = 1 << max(14, int(len(owners)).bit_length() + 6)
        tables = []
        for key, (length, _) in zip(self._walk(walk, joined, at), self.plans[walk], strict=True):
            own = np.array([self._length_class(len(self.words[i]) - s) == length for i, s in owners], bool)
            order = np.argsort(key[own], kind="stable")
            kept = np.array(owners, np.int64).reshape(-1, 2)[own][order]
            bitmap = np.zeros(size, bool)
            bitmap[key[own] & np.uint64(size - 1)] = True
            tables.append((bitmap, key[own][order], kept[:, 0], kept[:, 1]))
        return tables

    def _candidates(self, words: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
        """Items, and the places in ``words`` where they would start."""
        found = set()
        for walk in range(WALKS):
            for key, (bitmap, known, items, starts) in zip(self._walk(walk, words, at),
                                                           self.buckets[walk], strict=True):
                hits = np.flatnonzero(bitmap[key & np.uint64(len(bitmap) - 1)])
                low = np.searchsorted(known, key[hits], "left")
                high = np.searchsorted(known, key[hits], "right")
                for hit, first, last in zip(hits[low < high], low[low < high], high[low < high]):
                    found.update(zip(items[first:last].tolist(), (at[hit] - starts[first:last]).tolist()))
        return found

    def edits(self, item: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int]:
        """Fewest word edits between the item and a run of words near ``start``, and that run."""
        if start >= 0 and np.array_equal(words[start:start + len(item)], item):
            return 0, start, start + len(item)
        slack = int(self.most_edits * len(item))
        begin = max(0, start - slack)
        near = words[begin:max(0, start) + len(item) + slack]
        if len(set(item.tolist()).difference(near.tolist())) > slack:
            return len(item), start, start
        # Any run may match: starting costs nothing, and the best end is picked at the end.
        row = np.zeros(len(near) + 1, np.int64)
        origin = np.arange(len(near) + 1)
        for i, word in enumerate(item.tolist(), 1):
            above, came, left = row.tolist(), origin.tolist(), i
            row[0], source = i, 0
            now, where = [i], [0]
            for j, other in enumerate(near.tolist(), 1):
                best, source = min((above[j - 1] + (word != other), came[j - 1]),
                                   (above[j] + 1, came[j]), (left + 1, source))
                now.append(best)
                where.append(source)
                left = best
            row, origin = np.array(now), np.array(where)
        end = int(row.argmin())
        return int(row[end]), begin + int(origin[end]), begin + end

    def search(self, texts: list[str]) -> list[list[Match]]:
        """Per text, its matches: item id, first word, end word and edits."""
        found: list[list[Match]] = [[] for _ in texts]
        tail = np.zeros(int(1.5 * max((c for p in self.plans for c, _ in p), default=1)) + 2, np.uint64)
        batch: list[tuple[int, np.ndarray]] = []
        size = 0
        for number, text in enumerate([*texts, None]):
            words = np.zeros(0, np.uint64) if text is None else _words(text)
            if batch and (text is None or size + len(words) > CHUNK_WORDS):
                self._search_batch(batch, tail, found)
                batch, size = [], 0
            if len(words):
                batch.append((number, words))
                size += len(words)
        return found

    def _search_batch(self, batch: list[tuple[int, np.ndarray]], tail: np.ndarray,
                      found: list[list[Match]]) -> None:
        # A zero, which no word hashes to, keeps neighbouring texts apart.
        gap = np.zeros(1, np.uint64)
        joined = np.concatenate([*(part for _, words in batch for part in (words, gap)), tail])
        offsets = np.cumsum([0, *(len(words) + 1 for _, words in batch)])
        at = np.flatnonzero(self.anchor[_low(joined[:offsets[-1]])])
        best: dict[tuple[int, int, int], tuple[int, int]] = {}

        def is_whole(candidate: tuple[int, int]) -> bool:
            words = self.words[candidate[0]]
            return np.array_equal(joined[max(0, candidate[1]):][:len(words)], words)

        whole: dict[int, list[int]] = {}
        # Whole copies come first; other candidates that overlap them say nothing new.
        candidates = sorted((not is_whole(c), c) for c in self._candidates(joined, at))
        for edited, (item, start) in candidates:
            words = self.words[item]
            if not edited:
                whole.setdefault(item, []).append(start)
            elif any(abs(start - other) < len(words) for other in whole.get(item, ())):
                continue
            # The anchor that led here lies within the item's first half.
            own = int(np.searchsorted(offsets, max(0, start + len(words) // 4), "right")) - 1
            for k in {min(max(own + d, 0), len(batch) - 1) for d in (-1, 0, 1)}:
                if start + len(words) <= offsets[k] or start >= offsets[k + 1]:
                    continue
                edits, begin, end = self.edits(words, batch[k][1], start - int(offsets[k]))
                if edits <= self.most_edits * len(words):
                    place = (batch[k][0], item, begin)
                    best[place] = min(best.get(place, (edits, end)), (edits, end))
        for (number, item, begin), (edits, end) in sorted(best.items()):
            found[number].append((self.ids[item], begin, end, edits))


def _words(text: str) -> np.ndarray:
    return word_hashes(text.encode("utf-8", "replace").translate(ASCII_LOWER))[0]


def _low(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(0xFFFF)).astype(np.int64)


def _matches(text: Column, index: Broadcast) -> Column:
    @F.pandas_udf("array<struct<item_id:bigint,start_word:int,end_word:int,edits:int>>")
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "start_word", "end_word", "edits")
        for texts in batches:
            found = index.value.search([t or "" for t in texts])
            yield pd.Series([[dict(zip(names, match, strict=True)) for match in row] for row in found],
                            dtype=object)

    return matches(text)


def benchmark_matches(text: Column, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> list[Column]:
    """Columns that list a text's benchmark passages, one per index of ITEMS_PER_INDEX items."""
    spark = benchmark.sparkSession
    prepare_session(spark)
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    parts = max(1, -(-items.count() // ITEMS_PER_INDEX))
    columns = []
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        columns.append(_matches(text, spark.sparkContext.broadcast(PassageIndex(
            sorted((r.item_id if r.item_id is not None else -1, r.text) for r in rows), most_edits))))
    return columns


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for each benchmark passage in a document, with its place and its edits in words."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = benchmark_matches(F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return (documents.select("doc_id", F.flatten(F.array(*found)).alias("matches"))
            .select("doc_id", F.inline("matches")))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their columns unchanged."""
    for found in benchmark_matches(F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")):
        docs = docs.filter(F.size(found) == 0)
    return docs
