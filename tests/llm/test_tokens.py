"""Token store and piece codec: exact round trips on odd texts."""

import os
import random
from pathlib import Path

import numpy as np
import pytest

from tests.llm.rows import ODD, documents
from tidemark.llm import piece_codec, token_store
from tidemark.llm.batches import hashed_words


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def codec(folder):
    return piece_codec.PieceCodec((folder / "piece_bpe_32k.model").read_bytes())


def _table(codec, text):
    """Ids from a search that keeps the whole table."""
    best = [(0.0, 0, None)]
    for i in range(1, len(text) + 1):
        found = (best[i - 1][0] + codec.worst, i - 1, text[i - 1])
        for size in range(1, min(i, codec.longest) + 1):
            piece = codec.pieces.get(text[i - size:i])
            if piece and best[i - size][0] + piece[0] > found[0]:
                found = (best[i - size][0] + piece[0], i - size, piece[1])
        best.append(found)
    path, i = [], len(text)
    while i:
        path.append(best[i][2])
        i = best[i][1]
    return [x for v in reversed(path) for x in codec._ids(v)]


def test_stream_finds_the_best_pieces(codec):
    draw = random.Random(3)
    for size in (1, 17, 64, 65, 3000):
        text = "".join(draw.choice("the and\n.x▁é漢") for _ in range(size))
        want = _table(codec, " " + text)
        assert codec.encode(text) == want
        assert list(codec.stream([" ", *text])) == want
        assert codec.decode(want) == text


def test_stream_gives_ids_before_the_text_ends(codec):
    read = []

    def parts():
        for i in range(1000):
            read.append(i)
            yield "some words "

    next(codec.stream(parts()))
    assert len(read) < 20


def test_pieces_of_odd_rows(spark, folder):
    model = (folder / "piece_bpe_32k.model").read_bytes()
    docs = documents(spark).withColumnRenamed("source", "piece_ids")  # a clashing name
    rows = piece_codec.decode(piece_codec.encode(docs, model), model).collect()
    assert len(rows) == len(ODD)
    assert all(r.decoded == (r.text or "") for r in rows)


def test_grammar_round_trip():
    draw = np.random.default_rng(5)
    for ids in (np.zeros(0, int), np.array([3]), np.full(1000, 7), draw.integers(0, 9, 5000),
                np.tile(draw.integers(0, 49_000, 300), 20)):
        g = token_store.compress(ids, 49_408)
        assert (g.decode() == ids).all()
        assert (g.decode(3, 900) == ids[3:900]).all()
    assert len(g.symbols) < len(ids) / 4


def test_stored_tokens_match_direct_encoding(spark, folder, tmp_path):
    from tokenizers import Tokenizer

    model = (folder / "word_bpe_49k.json").read_text(encoding="utf-8")
    token_store.write_tokens(documents(spark), str(tmp_path / "t"), model, 2, block_tokens=50)
    starts = {r.block: r.block_start for r in token_store.block_starts(spark, str(tmp_path / "t")).collect()}
    rows = sorted(token_store.read_tokens(spark, str(tmp_path / "t")).collect(),
                  key=lambda r: starts[r.block] + r.offset)
    own, at = Tokenizer.from_str(model), 0
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD), key=lambda i: (i is not None, i))
    texts = dict(ODD)
    for r in rows:
        ids = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert (starts[r.block] + r.offset, r.n_tokens) == (at, len(ids))
        at += len(ids)


def test_word_hashes_ignore_only_ascii_case():
    w = hashed_words(["Ab  aB\tc", "", "É é", "ab"])
    assert w.offsets.tolist() == [0, 3, 3, 5, 6]
    h = w.hashes
    assert h[0] == h[1] == h[5] != h[2] and h[3] != h[4]
