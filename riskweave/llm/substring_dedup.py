"""Removes passages that an earlier document holds too, found with suffix automata.

A window of words is compared through its anchor: the short word sequence inside it
with the smallest hash, which is the same wherever the window occurs.  Consecutive
windows with one anchor form a run.  Equal runs are counted by hash; different runs
that share an anchor may still share windows.  Such runs are the reference shards:
each anchor's runs go into one small suffix automaton that knows the first document
of every sequence, and each run is streamed through it for matching statistics.
Anchors with more different runs than an automaton in memory can hold, such as the edge
of a passage quoted everywhere, are settled window by window, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import ensure_checkpoint_dir, written

ANCHOR_WORDS = 10
#: The automaton of so many runs takes about 150 MB; anchors with more different runs are settled window by window.
MOST_RUNS = 4_000
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def words_of(text: str | None) -> list[bytes]:
    """The runs of characters other than ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)


class _Hashes:
    """Hashes of any word sequences of one text."""

    def __init__(self, words: np.ndarray):
        powers = _powers(_BASE, len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])
        self.back = _powers(pow(_BASE, -1, 2 ** 64), len(words))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        h = (h ^ (h >> np.uint64(32))) * _MIX
        return h ^ (h >> np.uint64(29))


def runs_of(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Per run: its anchor's hash, its own hash, its first window and its number of windows."""
    if len(words) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    hashes = _Hashes(words)
    short = np.arange(len(words) - ANCHOR_WORDS + 1)
    anchors = hashes(short, short + ANCHOR_WORDS)
    inside = np.lib.stride_tricks.sliding_window_view(anchors, window - ANCHOR_WORDS + 1)
    at = inside.argmin(axis=1) + np.arange(len(inside))
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    count = np.diff(np.append(first, len(at)))
    whole = hashes(first, first + count + window - 1)
    return anchors[at[first]].view(np.int64), whole.view(np.int64), first, count


class SuffixAutomaton:
    """All word sequences of several texts, with the smallest document id that each occurs in."""

    def __init__(self):
        self.next, self.link, self.length, self.first = [{}], [-1], [0], [None]

    def _state(self, following: dict, link: int, length: int, doc) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first.append(doc)
        return len(self.next) - 1

    def _extend(self, last: int, word: int, doc: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            self.first[known] = min(doc, self.first[known])
            return known
        new = None if known is not None else self._state({}, 0, self.length[last] + 1, doc)
        at = last
        while new is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return new
        old = self.next[at][word]
        if self.length[old] == self.length[at] + 1:
            target = old
        else:
            target = self._state(dict(self.next[old]), self.link[old], self.length[at] + 1, self.first[old])
            while at >= 0 and self.next[at].get(word) == old:
                self.next[at][word] = target
                at = self.link[at]
            self.link[old] = target
        if new is None:
            self.first[target] = min(doc, self.first[target])
            return target
        self.link[new] = target
        return new

    def add(self, words: list[int], doc: int) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word, doc)

    def finish(self) -> None:
        """Hands first documents on to the shorter sequences that end alike."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if link := self.link[state]:
                self.first[link] = min(self.first[link], self.first[state])

    def first_documents(self, words: list[int], window: int) -> Iterator[int | None]:
        """Streams a text; for each full window the smallest document that holds it, None if none does."""
        state, matched = 0, 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if i >= window:
                yield self.first[state] if matched >= window else None


def _table(schema: list[tuple[str, pa.DataType]], columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema)], names=[n for n, _ in schema])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Takes out each word covered by a window that also starts in a document with a smaller id.

    Returns for each row its id, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by single spaces.  Windows (of 11 to 72 words) are judged on the input.
    Null and empty texts have no words.  Rows that repeat an id count as one document, so
    they take nothing from each other; rows with a null id are left whole.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    int64, binary = pa.int64(), pa.binary()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = [(n, int64) for n in ("doc", "anchor", "run", "at", "size")]
        for batch in batches:
            for doc, text in zip(batch[0].to_pylist(), batch[1]):
                found = runs_of(word_hashes(words_of(text.as_py())), window)
                if len(found[0]):
                    yield _table(schema, [np.full(len(found[0]), doc), *found])

    every_run = written(texts.filter("doc is not null").mapInArrow(
        runs, "doc long, anchor long, run long, at long, size long"), "passage-runs")
    repeated = (every_run.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b")
                .select("anchor").repartition(partitions))  # dealt anew, so that the join can split a common anchor
    all_runs = written(every_run.join(repeated, "anchor"), "repeated-runs")  # others hold no window of another document
    different = (all_runs.groupBy("anchor", "run")
                 .agg(F.min(F.struct("doc", "at", "size")).alias("first"), F.max("doc").alias("last")))
    shared = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs")).filter("runs > 1")
    contested = (different.join(shared.repartition(partitions), "anchor")
                 .select("anchor", "run", "runs", "first.*"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = [("anchor", int64), ("run", int64), ("runs", int64), ("doc", int64), ("words", binary)]
        for batch in batches:
            for doc, text, wanted in zip(*(c for c in batch.columns)):
                hashes = word_hashes(words_of(text.as_py()))
                rows = [(w["anchor"], w["run"], w["runs"], doc.as_py(),
                         hashes[w["at"]:w["at"] + w["size"] + window - 1].tobytes()) for w in wanted.as_py()]
                yield _table(schema, zip(*rows))

    wanted = contested.groupBy("doc").agg(F.collect_list(F.struct("anchor", "run", "runs", "at", "size")).alias("wanted"))
    passages = texts.join(wanted, "doc").mapInArrow(
        cut_out, "anchor long, run long, runs long, doc long, words binary").checkpoint()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, shard in groupby(rows, key=lambda r: r[0]):
            automaton, shard = SuffixAutomaton(), [(*r[:4], np.frombuffer(r[4], np.uint64).tolist()) for r in shard]
            for *_, doc, words in shard:
                automaton.add(words, doc)
            automaton.finish()
            found = [(anchor, run, sum(1 << i for i, first in enumerate(automaton.first_documents(words, window))
                                       if first is not None and first < doc)) for anchor, run, _, doc, words in shard]
            yield _table([("anchor", int64), ("run", int64), ("windows", int64)], zip(*found))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = [(n, int64) for n in ("anchor", "run", "doc", "place", "hash")]
        for batch in batches:
            for anchor, run, _, doc, words in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = _Hashes(np.frombuffer(words, np.uint64))
                place = np.arange(len(words) // 8 - window + 1)
                same = [np.full(len(place), x) for x in (anchor, run, doc)]
                yield _table(schema, [*same, place, hashes(place, place + window).view(np.int64)])

    matched = (passages.filter(F.col("runs") <= MOST_RUNS).repartition(partitions, "anchor").sortWithinPartitions("anchor")
               .mapInArrow(match, "anchor long, run long, windows long").filter("windows <> 0"))
    single = passages.filter(F.col("runs") > MOST_RUNS).mapInArrow(
        windows, "anchor long, run long, doc long, place long, hash long")
    earliest = (single.groupBy("anchor", "hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                .filter("first < last").repartition(partitions))
    settled = (single.join(earliest, ["anchor", "hash"]).filter("first < doc")
               .groupBy("anchor", "run").agg(F.expr("bit_or(shiftleft(1L, cast(place as int)))").alias("windows")))

    equal = different.filter("first.doc < last").select("anchor", "run", F.col("first.doc").alias("first"))
    known = (equal.join(matched.unionByName(settled), ["anchor", "run"], "full")
             .select("anchor", "run", "first", F.coalesce("windows", F.lit(0)).alias("windows"))
             .repartition(partitions))  # dealt anew, so that the join below can split a common run
    removed = (all_runs.join(known, ["anchor", "run"])
               .withColumn("windows", F.expr("case when doc > first then shiftleft(1L, cast(size as int)) - 1 else windows end"))
               .filter("windows <> 0").groupBy("doc").agg(F.collect_list(F.struct("at", "windows")).alias("removed")))

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = [("doc", int64), ("n_words", int64), ("n_removed", int64), ("kept_text", pa.string())]
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*batch.columns):
                words = words_of(text.as_py())
                change = np.zeros(len(words) + 1, np.int64)
                for span in spans.as_py() or ():
                    starts = span["at"] + np.flatnonzero([span["windows"] >> i & 1 for i in range(63)])
                    change[starts] += 1
                    change[starts + window] -= 1
                keep = np.cumsum(change[:-1]) == 0
                kept = b" ".join([w for w, k in zip(words, keep) if k] if not keep.all() else words)
                rows.append((doc.as_py(), len(words), len(words) - int(keep.sum()), kept.decode("utf-8", "replace")))
            yield _table(schema, zip(*rows) if rows else [()] * 4)

    return (texts.join(removed, "doc", "left")
            .mapInArrow(take_out, "doc long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("doc", id_col))
