"""Packing tokenized documents into as few fixed-length training sequences as possible.

The linear grouping scheme. Long pieces are sorted and dealt into groups of equal size, and
each group counts as if all its pieces were as long as its longest. For these few sizes, the
best mix of configurations (sets of sizes that fill a sequence) comes from a linear program.
Actual pieces then take the places, and the others go where they fit best, the longest
first. All this works on the number of pieces of each length, so its cost depends on the
sequence length alone. It yields runs of equal places, and each piece finds its own by its
rank among the pieces of its length.

Null texts count as empty and hold the end token only. Repeated rows are packed as documents
of their own, and an empty table gives an empty table. Texts of any length are tokenized whole.
"""

from __future__ import annotations

import functools
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedocs.llm.batches import prepare_session

CAPACITY = 2048
# A piece is long beyond a share of the sequence. The best share depends on the lengths, so each is tried.
LONG_SHARES = (1 / 2, 1 / 3, 1 / 4, 1 / 8)
GROUPS = 40
# Words whose tokens a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
CLOSING_MARKS = frozenset(".,;:!?")
WORDS_AT_ONCE = 10_000
# How the vocabulary marks a word's last token.
WORD_END = "</w>"


# -- tokens ---------------------------------------------------------------------

class WordTokens:
    """Token ids of texts, as little-endian 32-bit numbers, for tokenizers that drop white space and case.

    Blanks and line ends never belong to a token, so what lies between them is encoded once.
    Neither does a word's closing mark, so words are encoded without it and in lower case.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[id_ for token, id_ in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _words(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def learn(self, texts: Iterable[str]) -> None:
        """Encode the words of ``texts`` that are new, all at once."""
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new: set[str] = set()
        for text in texts:
            new.update(word for word in set(self._words(text)) if word not in known)
        parts = {word: (word[:-1], word[-1]) if word[-1:] in CLOSING_MARKS and word[-2:-1].isalpha() else (word, "")
                 for word in new if word}
        # Lower case of a capital sigma depends on its place, so the tokenizer decides it.
        parts = {word: (stem if "Σ" in stem else stem.lower(), mark) for word, (stem, mark) in parts.items()}
        stems = {part for pair in parts.values() for part in pair if part not in known}
        letters = [stem for stem in stems if stem.isalpha()]
        self._learn_one_by_one(list(stems.difference(letters)))
        for at in range(0, len(letters), WORDS_AT_ONCE):
            self._learn_together(letters[at:at + WORDS_AT_ONCE])
        known[""] = b""
        for word, (stem, mark) in parts.items():
            known[word] = known[stem] + known[mark]

    def _learn_one_by_one(self, stems: list[str]) -> None:
        for stem, found in zip(stems, self.tokenizer.encode_batch_fast(stems, add_special_tokens=False)):
            self.known[stem] = np.array(found.ids, "<u4").tobytes()

    def _learn_together(self, letters: list[str]) -> None:
        """Encode words of letters as one text, which is faster, and part its tokens at the word ends."""
        (found,) = self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(letters):  # letters to Python that the tokenizer counts as marks
            self._learn_one_by_one(letters)
            return
        data = ids.tobytes()
        for stem, start, end in zip(letters, [0] + ends, ends):
            self.known[stem] = data[start:end]

    def encode(self, text: str) -> bytes:
        """Ids of a text whose words are known."""
        return b"".join(map(self.known.__getitem__, self._words(text)))


@functools.lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer's definition (a few MB, fixed by its vocabulary) to the executors."""
    prepare_session(spark)
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_pieces(docs: DataFrame, tokenizer: Broadcast, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, ids): each text's ids and the end token, cut only if they exceed a sequence.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _word_tokens(tokenizer.value)
        for rows in batches:
            tokens.learn(rows["text"])
            pieces = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = tokens.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    pieces.append((doc_id, piece, at // 4, ids[at:at + 4 * capacity]))
            yield pd.DataFrame(pieces, columns=["doc_id", "piece", "start", "ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(cut, f"doc_id {id_type}, piece int, start long, ids binary")


# -- plan -----------------------------------------------------------------------

@dataclass
class Bins:
    """``count`` sequences with the same content: ``items`` are (length, copies in each)."""
    count: int
    room: int
    items: list[tuple[int, int]]


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, float]]:
    """The configurations, and how often to use each, that hold all items in the fewest bins.

    Solves the linear program by column generation: the dual prices of the present
    configurations tell, by a knapsack over the capacity, which other one would save bins.
    """
    sizes, demand = np.array(sizes), np.array(demand, float)
    basis = np.diag(capacity // sizes).astype(float)
    used = np.linalg.solve(basis, demand)
    for _ in range(60 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            options = np.where(sizes <= room, worth[room - sizes] + prices, 0)
            best = int(options.argmax())
            if options[best] > worth[room - 1] + 1e-12:
                worth[room], choice[room] = options[best], best
            else:
                worth[room] = worth[room - 1]
        if worth[capacity] <= 1 + 1e-7:
            break
        entering, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
                continue
            entering[choice[room]] += 1
            room -= sizes[choice[room]]
        change = np.linalg.solve(basis, entering)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        basis[:, leaving] = entering
        used = np.maximum(np.linalg.solve(basis, demand), 0)
    return [(basis[:, i].astype(int), float(used[i])) for i in range(len(sizes))]


def _grouped(counts: np.ndarray, shortest: int, groups: int) -> list[tuple[int, list[list[int]]]]:
    """Long pieces in groups of equal size: (longest length, [[length, number], ...]), longest first."""
    size = max(1, -(-int(counts[shortest:].sum()) // groups))
    found: list[tuple[int, list[list[int]]]] = []
    free = 0
    for length in range(len(counts) - 1, shortest - 1, -1):
        left = int(counts[length])
        while left:
            if not free:
                if found and found[-1][0] == length:
                    free = left  # the same size again: one group is enough
                else:
                    found.append((length, []))
                    free = size
            taken = min(left, free)
            found[-1][1].append([length, taken])
            left, free = left - taken, free - taken
    return found


def _fill(room: int, count: int, slots: list[list[list[int]]]) -> Iterator[Bins]:
    """Put actual pieces in the slots of ``count`` equal bins; bins with the same pieces stay together."""
    while count:
        same = min([count] + [members[0][1] for members in slots])
        items: dict[int, int] = defaultdict(int)
        for members in slots:
            items[members[0][0]] += 1
            members[0][1] -= same
            if not members[0][1]:
                members.pop(0)
        yield Bins(same, room - sum(length * copies for length, copies in items.items()), list(items.items()))
        count -= same


def _take(members: list[list[int]], number: int) -> list[list[int]]:
    taken = []
    while number:
        part = min(number, members[0][1])
        taken.append([members[0][0], part])
        members[0][1] -= part
        number -= part
        if not members[0][1]:
            members.pop(0)
    return taken


def _best_fit(counts: np.ndarray, bins: list[Bins], capacity: int) -> list[Bins]:
    """Add the counted pieces, longest first, each where the least room is left."""
    by_room: list[list[Bins]] = [[] for _ in range(capacity + 1)]
    for group in bins:
        by_room[group.room].append(group)
    for length in range(capacity, 0, -1):
        left, room = int(counts[length]), length
        while left:
            while room <= capacity and not by_room[room]:
                room += 1
            if room > capacity:
                by_room[capacity].append(Bins(left, capacity, []))
                room = capacity
            group = by_room[room].pop()
            copies = min(room // length, left)
            filled = min(group.count, left // copies)
            if filled < group.count:
                by_room[room].append(Bins(group.count - filled, room, list(group.items)))
            rest = room - copies * length
            by_room[rest].append(Bins(filled, rest, group.items + [(length, copies)]))
            left -= copies * filled
    return [group for groups in by_room for group in groups if group.items]


def plan(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS) -> list[Bins]:
    """The fewest sequences found for ``counts[length]`` pieces of each length."""
    plans = [_plan(counts.copy(), capacity, int(capacity * share) + 1, groups) for share in LONG_SHARES]
    return min(plans, key=lambda bins: sum(group.count for group in bins))


def _plan(counts: np.ndarray, capacity: int, long_from: int, groups: int) -> list[Bins]:
    grouped = _grouped(counts, long_from, groups)
    bins: list[Bins] = []
    if grouped:
        sizes = [longest for longest, _ in grouped]
        demand = [sum(number for _, number in members) for _, members in grouped]
        for places, often in configurations(sizes, demand, capacity):
            count = int(often + 1e-6)
            if count:
                slots = [_take(grouped[i][1], count) for i, n in enumerate(places) for _ in range(n)]
                for group in _fill(capacity, count, slots):
                    for length, copies in group.items:
                        counts[length] -= copies * group.count
                    bins.append(group)
    return _best_fit(counts, bins, capacity)


# -- places ---------------------------------------------------------------------

# Length and rank in one sortable number.
_RANK_BITS = 48


def _places(bins: list[Bins]) -> np.ndarray:
    """Sorted runs of places: first length and rank, copies in a sequence, first sequence, first offset."""
    runs, next_rank, sequence = [], defaultdict(int), 0
    for group in bins:
        offset = 0
        for length, copies in group.items:
            runs.append(((length << _RANK_BITS) + next_rank[length], copies, sequence, offset))
            next_rank[length] += copies * group.count
            offset += length * copies
        sequence += group.count
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _placing(places: np.ndarray, first_ranks: dict[int, dict[int, int]]) -> Callable:
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = None
        for rows in batches:
            if rows.empty:
                continue
            if ranks is None:
                ranks = dict(first_ranks[int(rows["part"].iloc[0])])
            length = rows["length"].to_numpy(np.int64)
            rank = rows.groupby("length").cumcount().to_numpy() + rows["length"].map(ranks).to_numpy(np.int64)
            for value, number in rows["length"].value_counts().items():
                ranks[value] += number
            key = (length << _RANK_BITS) + rank
            first, copies, sequence, offset = places[np.searchsorted(places[:, 0], key, "right") - 1].T
            yield rows.drop(columns="part").assign(sequence_id=sequence + (key - first) // copies,
                                                   offset=offset + (key - first) % copies * length)
    return place


def packed(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, from its ``length`` (1 to ``capacity``).

    The pieces of a sequence follow each other without gaps. Pass ids and lengths only, as
    the rows are shuffled once, sorted by length and by their other columns.
    """
    prepare_session(spark)
    others = [c for c in pieces.columns if c != "length"]
    # Each partition then holds a range of lengths, and a frequent length spreads over many.
    dealt = (pieces.repartitionByRange("length", *others)
             .withColumn("part", F.spark_partition_id()).checkpoint())
    # As lengths are sorted, these are no more rows than there are partitions and lengths.
    sizes = dealt.groupBy("part", "length").count().orderBy("part").collect()
    counts = np.zeros(capacity + 1, np.int64)
    first_ranks: dict[int, dict[int, int]] = defaultdict(dict)
    for row in sizes:
        first_ranks[row["part"]][row["length"]] = int(counts[row["length"]])
        counts[row["length"]] += row["count"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInPandas(_placing(_places(plan(counts, capacity)), dict(first_ranks)),
                             f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = token_pieces(docs, load_tokenizer(spark)).select(
        "doc_id", "piece", "start", (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32")).checkpoint()
    return packed(spark, pieces)
