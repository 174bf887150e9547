"""Packing and length counts against the tokenizer run on each whole text."""

import zlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from berthlake.llm.lengths import at_limits, encoded_lengths, length_histogram
from berthlake.llm.packing import fullest_subset, pack_documents
from berthlake.llm.tokens import read_tokenizer

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def expected(tokenizer_file):
    t = Tokenizer.from_file(tokenizer_file)
    return [t.encode(x or "", add_special_tokens=False).ids for x in ODD_TEXTS]


@pytest.mark.parametrize("window", [64, 4096])
def test_every_id_is_packed_once(spark, odd_documents, tokenizer_file, expected, window):
    rows = pack_documents(odd_documents, read_tokenizer(tokenizer_file), 2, window, max_padding=2).collect()
    ids = {(r.doc_id, r.start): np.frombuffer(r.ids, "<u4") for r in rows}
    for doc_id, own in enumerate(expected):
        parts = [v for k, v in sorted(ids.items()) if k[0] == doc_id]
        assert np.concatenate(parts).tolist() == own + [2]
        assert {r.doc_tokens for r in rows if r.doc_id == doc_id} == {len(own) + 1}
    for _, own in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert window - 2 <= end <= window or end & (end - 1) == 0


def test_empty_table(spark, odd_documents, tokenizer_file):
    none = odd_documents.where("false")
    assert pack_documents(none, read_tokenizer(tokenizer_file), 2).count() == 0
    assert length_histogram(encoded_lengths(none, read_tokenizer(tokenizer_file))).count() == 0


def test_crc_matches_zlib(spark, odd_documents, tokenizer_file):
    row = pack_documents(odd_documents, read_tokenizer(tokenizer_file), 2).select("ids", F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(bytes(row.ids))


def test_subset_is_the_fullest():
    rng = np.random.default_rng(3)
    for _ in range(200):
        counts = {int(k): int(n) for k, n in zip(rng.integers(2, 40, 4), rng.integers(1, 4, 4))}
        room = int(rng.integers(1, 90))
        sums = {0}
        for k, n in counts.items():
            sums = {s + k * i for s in sums for i in range(n + 1) if s + k * i <= room}
        taken = fullest_subset(counts, room)
        assert sum(k * n for k, n in taken.items()) == max(sums)
        assert all(n <= counts[k] for k, n in taken.items())


def test_limits(spark, odd_documents, tokenizer_file, expected):
    lengths = encoded_lengths(odd_documents, read_tokenizer(tokenizer_file))
    assert {r.doc_id: r.tokens for r in lengths.collect()} == {i: len(x) for i, x in enumerate(expected)}
    histogram = length_histogram(lengths, block=4)
    sizes = [len(x) for x in expected]
    rows = {r.context_limit: r for r in histogram.collect()}
    assert set(rows) == set(sizes)
    asked = at_limits(histogram, spark.createDataFrame([(x,) for x in (0, 1, 3, 17, 10**6)], "context_limit long"))
    for r in [*rows.values(), *asked.collect()]:
        assert r.tokens_kept == sum(min(s, r.context_limit) for s in sizes)
        assert r.documents_over == sum(s > r.context_limit for s in sizes)
        assert r.tokens_total == sum(sizes)
        assert abs(r.quantile - sum(s <= r.context_limit for s in sizes) / len(sizes)) < 1e-12
