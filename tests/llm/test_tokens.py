"""Token operators against the libraries whose results they must equal."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from txrisk.llm import packing, pieces, token_counts, token_files

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def expected(docs, vocabulary):
    """(doc_id, ids with the end id) of every row, by the tokenizers library."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary(BYTES))
    return [(r.doc_id, [*library.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.collect()]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def order(pair):
    return (pair[0] is not None, pair[0] or 0, *pair[1:])


def test_token_counts(docs, empty, vocabulary, expected):
    got = token_counts.token_counts(docs, vocabulary(BYTES)).collect()
    assert sorted(((r.doc_id, r.n_tokens) for r in got), key=order) == sorted(
        ((d, len(ids) - 1) for d, ids in expected), key=order)
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)
    assert token_counts.token_counts(empty, vocabulary(BYTES)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(" \n\tab'sZ1é\xa0　\x1c\0՘₏日🎉") | st.characters(codec="utf-8"), max_size=40))
def test_token_counts_of_any_text(text):
    import os

    counter = token_counts._counter(os.path.join(os.environ["TOKENIZER_DIR"], BYTES))
    assert counter.count([text])[0] == len(counter._library.encode(text, add_special_tokens=False))


def test_token_files_round_trip(spark, docs, empty, vocabulary, expected, tmp_path):
    for name, table in (("some", docs), ("none", empty)):
        token_files.write_token_files(table, str(tmp_path / name), vocabulary(BYTES))
    got = sorted(token_files.token_file_index(spark, str(tmp_path / "some")).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    assert sorted(((r.doc_id, r.ids_crc32) for r in got), key=order) == sorted(((d, crc(ids)) for d, ids in expected), key=order)
    assert token_files.token_file_index(spark, str(tmp_path / "none")).count() == 0


def test_token_files_are_read_where_they_lie(spark, docs, vocabulary, tmp_path, capsys):
    """Large corpora have more segments than a join would send to every task by itself."""
    token_files.write_token_files(docs, str(tmp_path / "ids"), vocabulary(BYTES))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        token_files.token_file_index(spark, str(tmp_path / "ids")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=3000), st.sampled_from([0.0, 0.05, 0.5]))
def test_blocks_keep_any_ids(ids, outliers):
    ids = np.array(ids, dtype=np.uint32)
    assert (token_files.unpack_ids(token_files.pack_ids(ids, outliers)) == ids).all()


def test_pieces_equal_the_library(docs, empty, vocabulary):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=vocabulary(PIECES))
    got = sorted(((r.doc_id, list(r.ids), r.decoded) for r in pieces.encode_pieces(docs, vocabulary(PIECES)).collect()), key=order)
    want = [(r.doc_id, library.encode(r.text or "", add_bos=True, add_eos=True)) for r in docs.collect()]
    assert got == sorted(((d, ids, library.decode(ids)) for d, ids in want), key=order)
    assert pieces.encode_pieces(empty, vocabulary(PIECES)).count() == 0


def test_packing_is_whole_and_dense(docs, empty, vocabulary, expected):
    rows = packing.pack_corpus(docs, vocabulary(BYTES), size=256).collect()
    by_id = defaultdict(list)
    for doc_id, ids in expected:
        by_id[doc_id].append(ids)
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in expected)
    for r in rows:
        assert any(crc(ids[r.start:r.start + r.length]) == r.ids_crc32 for ids in by_id[r.doc_id])
        assert r.length == 256 or r.piece == 0
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist()
        assert sum(n for _, n in held) <= 256
    assert packing.pack_corpus(empty, vocabulary(BYTES)).count() == 0


def test_groups_exchange_documents(spark):
    lengths = np.random.default_rng(5).integers(1, 100, 3000)
    pieces_table = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "row bigint, length bigint")
    packed = packing.pack_pieces(pieces_table, 100, per_group=100).toPandas()
    assert sorted(packed["row"]) == list(range(3000))
    assert packed.groupby("sequence_id")["length"].sum().max() <= 100
    alone = sum(len(packing.best_fit(lengths[i::30], 100)[2]) for i in range(30))
    bound = packing.fewest_bins(np.bincount(lengths, minlength=101), 100)
    assert bound <= packed["sequence_id"].nunique() < alone


def test_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(1)
    for _ in range(200):
        lengths = draw.integers(draw.integers(1, 30), 61, draw.integers(1, 40))
        assert packing.fewest_bins(np.bincount(lengths, minlength=61), 60) <= len(packing.best_fit(lengths, 60)[2])
    assert packing.fewest_bins(np.bincount([31] * 10, minlength=61), 60) == 10
