"""Infills, conversation prefixes and packing, against plain versions on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricedocs.llm import conversations, infill, packing
from pricedocs.llm.batches import ROWS_PER_BATCH


@pytest.fixture
def small_batches(spark):
    before = spark.conf.get(ROWS_PER_BATCH)
    spark.conf.set(ROWS_PER_BATCH, "3")
    yield
    spark.conf.set(ROWS_PER_BATCH, before)


# -- infills ----------------------------------------------------------------------

def test_line_index_finds_every_rank():
    for lines in (0, 1, 7, 8, 9, 64, 65, 700):
        units = ["é" * (i % 5) + "\n" for i in range(lines)] + ["end"] * (lines % 2)
        index = infill.LineIndex("".join(units))
        assert len(index) == len(units)
        for rank in range(len(units) + 1):
            assert index.code_points(rank) == len("".join(units[:rank]))


def test_infills_equal_plain_version(spark):
    texts = [None, "", "\n", "\n\n", "one line", "a\nb\nc", "é\n😀\r\nü", "has <P> inside\nx", "<S>", "a <\nP>\n<",
             "S>\n<M\n>", "long line " * 20_000 + "\n" + "x\n" * 30_000]
    rows = list(enumerate(texts)) + [(3, texts[5]), (3, texts[5]), (None, "q\nr")]
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in rows], "doc_id long, text string, lang string, n int")
    found = infill.with_middle_last(docs).withColumn("again", infill.restored(F.col("output"), F.col("form")))
    want = []
    for doc_id, text in rows:
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text):
            want.append((doc_id, "kept", len(units), "plain", None, None, text, text))
        elif draws[3] % 100 < 50:
            want.append((doc_id, "kept", len(units), "spm", len(prefix), len(middle),
                         f"<S>{suffix}<P>{prefix}<M>{middle}", text))
        else:
            want.append((doc_id, "kept", len(units), "psm", len(prefix), len(middle),
                         f"<P>{prefix}<S>{suffix}<M>{middle}", text))
    got = found.select("doc_id", "lang", "n", "form", "prefix_chars", "middle_chars", "output", "again").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {row["form"] for row in got} == {"plain", "psm", "spm"}
    assert infill.with_middle_last(docs.limit(0)).count() == 0
    assert {r.form for r in infill.with_middle_last(docs, percent=0).collect()} == {"plain"}


# -- conversations ------------------------------------------------------------------

def _plain_nodes(conversations_by_id):
    members = defaultdict(list)
    for conv_id, turns in conversations_by_id.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * words
            leaves[node[:depth]] += not children[node]
    return sorted(
        ((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node],
          saved[node], hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(conversations_by_id[c]) == len(node))
                                      .encode()).hexdigest()) for node, ids in members.items()), key=repr)


def test_prefix_nodes_equal_plain_version(spark, small_batches):
    # Made-up chat turns: few different ones, so that openings and whole conversations repeat.
    choice = random.Random(3)
    turns, plain = [], {}
    for conv_id in range(150):
        length = choice.choice([1, 2, 3, 5]) if conv_id % 3 else 4
        own = [(choice.choice(["user", "system"]), choice.choice(["", "hi you", "go  on\nnow"]))
               for _ in range(length)] if conv_id % 3 else [("user", "the same"), ("system", "x")] * 2
        plain[conv_id] = tuple(own)
        turns += [(conv_id, at, role or None, text or None, 1) for at, (role, text) in enumerate(own)]
    choice.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, words int")
    nodes = conversations.prefix_nodes(spark, conversations.turn_sequences(frame))
    assert sorted(map(tuple, nodes.collect()), key=repr) == _plain_nodes(plain)


def test_conversations_with_many_next_turns_nulls_and_ties(spark, small_batches):
    # Made-up chat turns: 400 answers to one question need every node layout.
    turns = [(i, 0, "user", "question") for i in range(400)] + [(i, 1, "user", f"answer {i}") for i in range(400)]
    plain = {i: (("user", "question"), ("user", f"answer {i}")) for i in range(400)}
    turns += [(500, 1, "b", "late"), (500, None, "z", "first"), (500, 1, "a", "tie"), (500, 1, "a", "tie"),
              (None, 0, "user", "nobody's")]
    plain[500] = (("z", "first"), ("a", "tie"), ("a", "tie"), ("b", "late"))
    turns += [(501, i, "user", f"turn {i}") for i in range(3000)]
    plain[501] = tuple(("user", f"turn {i}") for i in range(3000))
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    sequences = conversations.turn_sequences(frame)
    found = conversations.prefix_nodes(spark, sequences).collect()
    del plain[501]
    got = [r for r in found if not (r.conv_id == 501 and r.depth)]
    assert len(found) - len(got) == 3000
    want = [row for row in _plain_nodes(plain) if row[1]]
    assert sorted((tuple(r) for r in got if r.depth), key=repr) == want
    root = next(r for r in got if not r.depth)
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves) == (0, 402, 3, 402)
    assert conversations.prefix_nodes(spark, sequences.limit(0)).count() == 0


def test_conversations_without_turns_are_in_the_root_only(spark):
    sequences = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<struct<id string, words int>>")
    (root,) = conversations.prefix_nodes(spark, sequences).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())


# -- packing --------------------------------------------------------------------------

def _sequences(bins):
    return sum(group.count for group in bins)


def test_plans_hold_every_piece_and_come_near_the_bound():
    draw = np.random.default_rng(1)
    for lengths, slack in ((draw.integers(1, 2049, 20_000), 1.01), (draw.integers(600, 800, 20_000), 1.08),
                           (np.full(1001, 700), 1.5), (np.array([5]), 1), (np.array([2048, 2048]), 1)):
        counts = np.bincount(lengths, minlength=2049)
        bins = packing.plan(counts)
        placed = np.zeros(2049, int)
        for group in bins:
            assert sum(length * copies for length, copies in group.items) + group.room == 2048 and group.room >= 0
            for length, copies in group.items:
                placed[length] += copies * group.count
        assert (placed == counts).all()
        assert _sequences(bins) <= np.ceil(lengths.sum() / 2048) * slack
    assert packing.plan(np.zeros(2049, int)) == []


def test_linear_program_beats_best_fit_where_it_can():
    # Best fit puts two pieces of 5 together, which leaves a gap of 2 in each sequence of 12.
    counts = np.bincount([5] * 30 + [4] * 60 + [3] * 60 + [2] * 15, minlength=13)
    assert _sequences(packing.plan(counts, 12)) == -(-(5 * 30 + 4 * 60 + 3 * 60 + 2 * 15) // 12)


def test_packed_documents_are_whole_and_gapless(spark, small_batches):
    choice = random.Random(5)
    words = ["Price", "don't", "ÉTÉ", "é", "x9y", " ", "\x1c", "<|endoftext|>", "日本", "a\tb", "--", "\n"]
    texts = [None, "", " ", "\n\n"] + [" ".join(choice.choices(words, k=choice.randrange(1, 900))) for _ in range(60)]
    texts.append("very long " * 20_000)
    rows = list(enumerate(texts)) + [(7, texts[7])] * 3 + [(None, "no id")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, ids string")
    pieces = packing.token_pieces(docs, packing.load_tokenizer(spark)).select(
        "doc_id", "piece", "start", (F.length("ids") / 4).cast("int").alias("length"), F.crc32("ids").alias("crc"))
    found = packing.packed(spark, pieces).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    want = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start:start + 2048], "<u4")
            want.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((tuple(r)[:5] for r in found), key=repr) == sorted(want, key=repr)
    places = defaultdict(list)
    for row in found:
        places[row.sequence_id].append((row.offset, row.length))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.packed(spark, pieces.limit(0)).count() == 0
