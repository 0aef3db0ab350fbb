"""Packing, sharding and web archives on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from reelscope.llm import packing
from reelscope.llm.packing import choose_cuts, pack_documents
from reelscope.llm.sharding import assign_shards
from reelscope.llm.warc import read_archives, write_archives

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: accents, contractions, special-token strings, blanks, long and repeated rows."""
    rng = random.Random(3)
    words = ["The", "it's", "Ünder", "été", "42nd", "ΣΑΣ", "end.", "stop!", "a b", "x,y", "don't,", "日本語。", "œuvre***", "Maße%%%.", "a(.", "e\u0301t.", "ǆ!?"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [prose(rng.randrange(1, 900)) for _ in range(120)]
    docs += [None, "", " \n\t", "a <|endoftext|> b", "A <|ENDOFTEXT|> b", "x" * 30_000, prose(9000), docs[0], docs[0]]
    return list(enumerate(docs))


def test_packing_keeps_every_token_once(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    rows = pack_documents(frame.withColumn("offset", F.lit("clash")), TOKENIZER, length=512).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(pieces.setdefault(row.doc_id, b"")) // 4 and len(row.ids) == 4 * row.length > 0
        pieces[row.doc_id] += row.ids
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert pieces[doc_id] == struct.pack(f"<{len(ids)}I", *ids), text
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 512 and sum(filled.values()) > 0.93 * 512 * len(filled)


def test_tokenizer_remembers_a_bounded_number_of_words(monkeypatch, texts):
    """Memory stays bounded within one text of ever new (made-up) words too, and forgotten words get the same ids again."""
    monkeypatch.setattr(packing, "_CACHED_WORDS", 50)
    with open(TOKENIZER, encoding="utf-8") as file:
        tokenizer, plain = packing.WordTokenizer(file.read()), Tokenizer.from_file(TOKENIZER)
    rng = random.Random(4)
    new = " ".join("the " + "".join(rng.choice("abcdeé") for _ in range(9)) + rng.choice(("", ".", "#!")) for _ in range(2000))
    for text in [new, *[text for _, text in texts], new]:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert tokenizer.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
        assert len(tokenizer._words) <= 50 and len(tokenizer._words._older) <= 50


def test_cuts_cost_the_least_of_all_choices():
    rng = random.Random(1)
    for _ in range(200):
        cuts = np.append(0, np.cumsum([rng.randrange(1, 9) for _ in range(9)]))
        penalty = np.array([rng.choice((0, 2, 7)) for _ in cuts])
        price = {int(c): int(p) for c, p in zip(cuts, penalty)}

        def cost(ends):
            sizes = np.diff([0, *ends])
            return sum(10 - s + price[int(e)] for s, e in zip(sizes, ends)) if max(sizes) <= 10 else 10 ** 9
        choices = (c + (cuts[-1],) for n in range(9) for c in itertools.combinations(cuts[1:-1], n))
        assert cost(choose_cuts(cuts, penalty, 10)) == min(map(cost, choices))


def test_shards_have_nearly_equal_bytes(spark, texts):
    rows = texts * 20 + [(None, "no id"), (7, "x" * 20_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    placed = assign_shards(frame, shards=5).collect()
    want = sorted((d or -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in placed) == want
    sizes = [sum(r.size for r in placed if r.shard == s) for s in range(5)]
    assert max(sizes) < 1.02 * sum(sizes) / 5 and min(sizes) > 0.98 * sum(sizes) / 5
    for s in range(5):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots)))
    assert assign_shards(frame.limit(0)).count() == 0


def test_equal_texts_share_a_shard_unless_they_exceed_it(spark):
    rng = random.Random(7)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    texts = [t for _ in range(300) for t in [prose(rng.randrange(400))] * rng.choice((1, 1, 2, 7))] + [None, "", ""]
    hot = prose(200)
    rows = list(enumerate(texts + [hot] * 1500)) + [(None, hot)] * 500
    placed = assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), shards=6).collect()
    of_text = {}
    for r in placed:
        of_text.setdefault((r.size, r.text_crc32), set()).add(r.shard)
    hot_shards = of_text.pop((208, zlib.crc32(hot.encode())))
    assert all(len(shards) == 1 for shards in of_text.values()) and len(hot_shards) > 1
    sizes = [sum(r.size for r in placed if r.shard == s) for s in range(6)]
    assert max(sizes) < 1.03 * sum(sizes) / 6 and min(sizes) > 0.97 * sum(sizes) / 6 and len(placed) == len(rows)
    assert len({(r.shard, r.slot) for r in placed}) == len(rows)


def test_archives_give_back_every_page(spark, tmp_dir):
    page = "<p>" + "long page ü " * 100
    rows = [(1, "http://a/", page), (2, "http://b/\r\nX: y z", page), (3, None, "short"), (4, "http://d/", "short"),
            (5, "http://e/", None), (None, "http://f/", page), (6, "http://g/", "\r\n\r\n" * 400), (2, "http://b/", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(0))
    back = read_archives(write_archives(pages, tmp_dir), tmp_dir).collect()
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0) for r in back)
    want = []
    for page_id, _, html in rows:
        body = (html or "").encode()
        revisit = html == page and page_id != 2
        want.append((page_id or 0, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", 2 if revisit else 0))
    assert got == sorted(want)
    assert {bytes(r.payload).decode() for r in back if r.payload is not None} == {html or "" for _, _, html in rows}
    assert read_archives(write_archives(pages.limit(0), tmp_dir), tmp_dir).count() == 0


def test_damaged_archives_are_refused(spark, tmp_dir):
    pages = spark.createDataFrame([(i, "http://a/", f"page {i} " * 50) for i in range(50)], "page_id long, url string, html string")
    archives = write_archives(pages.coalesce(1), tmp_dir)
    path = os.path.join(tmp_dir, archives.first().archive)
    with open(path, "rb") as file:
        whole = file.read()
    with open(path, "wb") as file:
        file.write(whole[:-5])
    with pytest.raises(Exception, match="ends within a frame"):
        read_archives(archives, tmp_dir).collect()
