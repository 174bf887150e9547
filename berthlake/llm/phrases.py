"""Frequent phrases of each language, and how firmly their words belong together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from berthlake.operators.components import cut

from .quotients import CountedKeys, gather, merge, pack, spread, unpack
from .words import chunks, find_words, mix

_BYTES = np.arange(256)
#: Phrases don't reach across these: . , ; : ! ? and line feed, vertical tab, form feed, carriage return.
BREAKS = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
SEPARATORS = BREAKS | np.isin(_BYTES, np.frombuffer(b" \t", np.uint8))
#: Text counted in one block of filters, the unit that one task merges at a time.
BLOCK_BYTES = 8 << 20
#: Keys that a task gathers before it packs them into filters.
GATHERED = 1 << 20
#: Places in the bitmap of frequent pairs, which every task gets: 16 MB, however many pairs there are.
PLACE_BITS = 27

PACKED = "block int, words int, runs binary, remainders binary, counters binary, langs array<string>, texts array<string>"
COUNTED = "words int, a long, b long, c long, n long, lang string, text string"


def _word_texts(words) -> pa.Array:
    """All words, end to end in one Arrow array."""
    size = words.end - words.start
    inside = np.zeros(len(words.raw) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    raw = words.raw[np.cumsum(inside[:-1]).astype(bool)]
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int64)),
                                                                pa.py_buffer(raw)])


def _lang_code(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _ngrams(chunk: pa.RecordBatch, often: np.ndarray | None) -> tuple[dict[int, list[np.ndarray]], pa.Array, pa.Array]:
    """Ids of all words and pairs, and language and text of each word; or, given a bitmap of pairs, ids of triples."""
    words = find_words(chunk["text"], SEPARATORS, lower=True)
    langs = chunk["lang"].dictionary_encode()
    codes = np.array([_lang_code(lang) for lang in langs.dictionary.to_pylist()], np.uint64)
    of = np.asarray(langs.indices)[words.text_of()]
    ids = mix(words.hash + codes[of]) if len(of) else words.hash
    broken = np.cumsum(BREAKS[words.raw])
    together = (broken[words.start[1:]] == broken[words.end[:-1] - 1]) & (np.diff(words.text_of()) == 0)
    if often is None:
        pairs = np.flatnonzero(together)
        return {1: [ids], 2: [ids[pairs], ids[pairs + 1]]}, langs.dictionary.take(pa.array(of)), _word_texts(words)
    place = (ids[:-1] ^ (ids[1:] << np.uint64(1))) >> np.uint64(64 - PLACE_BITS)
    together &= (often[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    triples = np.flatnonzero(together[1:] & together[:-1])
    return {3: [ids[triples], ids[triples + 1], ids[triples + 2]]}, pa.array([], pa.string()), pa.array([], pa.large_string())


def _pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """A bit for each place that a frequent pair falls on, as ``_ngrams`` finds it."""
    place = F.shiftrightunsigned(F.col("a").bitwiseXOR(F.shiftleft("b", 1)), 64 - PLACE_BITS)
    bits = (pairs.select(F.shiftright(place, 6).alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"),
                                                                              place.bitwiseAND(63).cast("int")).alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    often = np.zeros(1 << (PLACE_BITS - 6), np.uint64)
    often[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return often


def _counter(bits: int, often: Broadcast | None = None):
    """Executor function: count a task's phrases and pack them, a row for each length and block."""
    def rows(keys: dict[int, CountedKeys], langs: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        packed, ends = [], [0]
        for width, counted in keys.items():
            at = counted.blocks(bits)
            for block in np.flatnonzero(np.diff(at)):
                packed.append((int(block), width, *pack(counted, at[block], at[block + 1], bits)))
                ends.append(int(at[block + 1]) if width == 1 else len(texts))
        columns = list(zip(*packed)) or [()] * 5
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.cast(pa.string())) for values in (langs, texts)]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (
            pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))] + lists,
            ["block", "words", "runs", "remainders", "counters", "langs", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            counted, langs, texts = {}, *(pa.concat_arrays([g[i] for g in gathered]) for i in (1, 2))
            for width in gathered[0][0]:
                key = [np.concatenate([keys[width][i] for keys, _, _ in gathered]) for i in range(width)]
                counted[width], place = CountedKeys.merged(spread(key), np.ones(len(key[0]), np.int64))
                if width == 1:
                    langs, texts = langs.take(pa.array(place)), texts.take(pa.array(place))
            gathered.clear()
            yield from rows(counted, langs, texts)

        for chunk in chunks(batches):
            gathered.append(_ngrams(chunk, often.value if often else None))
            size += sum(len(key[0]) for key in gathered[-1][0].values())
            if size >= GATHERED:
                yield from flush()
                size = 0
        if gathered:
            yield from flush()
    return run


def _merger(bits: int, least: int):
    """Executor function: merge the filters of each block and give back what is frequent, and all words per language."""
    def table(counted: CountedKeys, langs: list | None, texts: list | None) -> pa.RecordBatch:
        ids = [part.view(np.int64) for part in gather(counted.key)]
        none = pa.nulls(len(counted.count), pa.int64())
        text = [pa.array(x, pa.string()) if x is not None else none.cast(pa.string()) for x in (langs, texts)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(counted.count), len(ids), np.int32)), *[pa.array(i) for i in ids], *[none] * (3 - len(ids)),
             pa.array(counted.count), *text], ["words", "a", "b", "c", "n", "lang", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i) for i in range(batch.num_columns))))
        for (block, width), group in groupby(rows, key=lambda row: (row[0].as_py(), row[1].as_py())):
            filters, langs, texts = [], [], []
            for row in group:
                filters.append(unpack(block, bits, width, tuple(x.as_py() for x in row[2:5])))
                if width == 1:
                    langs.append(row[5].values)
                    texts.append(row[6].values)
            counted, place = merge(filters, width)
            often = counted.count >= least
            frequent = CountedKeys([part[often] for part in counted.key], counted.count[often])
            if width > 1:
                yield table(frequent, None, None)
                continue
            langs, texts = pa.concat_arrays(langs), pa.concat_arrays(texts)
            _check_ids(np.concatenate([f.key[0] for f in filters]), frequent.key[0], langs, texts)
            yield table(frequent, langs.take(pa.array(place[often])).to_pylist(), texts.take(pa.array(place[often])).to_pylist())
            names = langs.take(pa.array(place)).dictionary_encode()
            totals = np.bincount(np.asarray(names.indices), counted.count.astype(np.float64), len(names.dictionary))
            every = CountedKeys([np.zeros(len(totals), np.uint64)], totals.astype(np.int64))
            total = table(every, names.dictionary.to_pylist(), None)
            yield total.set_column(0, "words", pa.array(np.zeros(len(totals), np.int32)))
    return run


def _check_ids(ids: np.ndarray, frequent: np.ndarray, langs: pa.Array, texts: pa.Array) -> None:
    """Stop if a frequent word shares its 64-bit id with another word; counts would mix."""
    at = np.flatnonzero(np.isin(ids, frequent))
    at = at[np.argsort(ids[at], kind="stable")]
    same = pa.array(np.flatnonzero(ids[at][1:] == ids[at][:-1]))
    for values in (langs, texts):
        values = values.take(pa.array(at))
        if len(same) and not values.take(same).equals(values.take(pa.array(np.asarray(same) + 1))):
            raise ValueError("two words share an id")


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Every word and phrase of up to three words that occurs ``least`` times or more in one language.

    Tasks count into counting quotient filters, which are dealt by their leading
    bits and merged block by block, so a task holds one block at a time and
    common words spread over all blocks. Three words can only be frequent if both
    pairs in them are, so those are counted first, and a bitmap of them spares
    most of the rest; what it lets through by chance is counted like all others. Result: ``words`` (how many), their ids
    ``a``, ``b`` and ``c``, the count ``n``, and for single words ``lang`` and
    ``text``. Rows with ``words`` 0 hold parts of the number of all words of ``lang``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // BLOCK_BYTES).bit_length())

    def counted(often: Broadcast | None) -> DataFrame:
        return (docs.mapInArrow(_counter(bits, often), PACKED).repartition("block").sortWithinPartitions("block", "words")
                .mapInArrow(_merger(bits, least), COUNTED))

    shorter = cut(counted(None))
    often = docs.sparkSession.sparkContext.broadcast(_pair_bitmap(shorter.where("words = 2")))
    return shorter.union(cut(counted(often)))


def firmness(whole: Column, left: Column, right: Column) -> Column:
    """floor(10^6 whole^2 / (left right)), exact for counts up to 10^15."""
    wide = lambda c: c.cast("decimal(16,0)")
    product = lambda a, b: (wide(a) * wide(b)).cast("decimal(32,0)")
    return F.call_function("div", (product(whole, whole) * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"),
                           product(left, right))


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words occur together most firmly.

    ``docs`` has text and lang (null: ``und``); null and empty texts have no
    words, repeated rows count each time, other columns are left out. A-Z are
    lower-cased; ``. , ; : ! ?`` and line breaks end a phrase, blanks and tabs a
    word. Phrases occur ``least`` times or more.

    A phrase cut in two has the score floor(10^6 a^2 / (l r)), of the counts of
    the whole and both parts; its loosest cut counts, the earlier of equal ones.
    A pair of which ``inside`` percent or more stand inside one longer frequent
    phrase is left out. Result: lang, rank, phrase, a, l, r, n (all words of the
    language) and score; equal scores rank by a, then phrase.
    """
    counts = count_phrases(docs, least)
    words = counts.where("words = 1").select(F.col("a").alias("id"), "n", "lang", "text")
    as_word = lambda place: words.select(F.col("id").alias(place), F.col("n").alias(f"n_{place}"), F.col("text").alias(f"text_{place}"),
                                         *(["lang"] if place == "a" else []))
    pairs = cut(counts.where("words = 2").select("a", "b", "n").join(as_word("a"), "a").join(as_word("b"), "b"))
    triples = (counts.where("words = 3").select("a", "b", "c", "n")
               .join(pairs.select("a", "b", "n_a", "text_a", "text_b", "lang", F.col("n").alias("n_ab")), ["a", "b"])
               .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n_b").alias("n_c"),
                                  F.col("text_b").alias("text_c"), F.col("n").alias("n_bc")), ["b", "c"]))
    around = (triples.select(F.explode(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"), "n")))
                             .alias("p")).groupBy("p.a", "p.b").agg(F.max("p.n").alias("longer")))

    def scored(df: DataFrame, phrase: list[str], cuts: list[tuple[str, str]]) -> DataFrame:
        cut_at = [F.struct(firmness(F.col("n"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"),
                           F.col(r).alias("r")) for k, (l, r) in enumerate(cuts)]
        return df.select("lang", F.concat_ws(" ", *phrase).alias("phrase"), F.col("n").alias("a"),
                         F.array_min(F.array(*cut_at)).alias("cut"))

    kept = pairs.join(around, ["a", "b"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("n"), F.lit(True)))
    found = reduce(DataFrame.union, [
        scored(kept, ["text_a", "text_b"], [("n_a", "n_b")]),
        scored(triples, ["text_a", "text_b", "text_c"], [("n_a", "n_bc"), ("n_ab", "n_c")])])
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return (found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
