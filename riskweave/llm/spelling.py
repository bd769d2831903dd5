"""Groups rare spellings with the common words that they differ from by one letter.

Each word's neighbourhood is generated as hashes, never as strings: replacing or deleting a
letter changes a polynomial hash by one addition.  The hashes are looked up in a blocked Bloom
filter of the vocabulary, which has a range of blocks for each word length.  Only the words
behind positive answers are spelt out and joined with the vocabulary, which removes the false
positives.  The filter is sent to the tasks in parts of a fixed size, one pass each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import written

#: The letters of words: ASCII in lower case, and U+00C0 to U+00FF.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
#: Blocks of 64 bits that one pass sends to the tasks (16 MB).
BLOCKS_PER_PASS = 2 ** 21
WORDS_PER_BLOCK = 3
#: Letters looked up together; bounds the memory of a task.
LETTERS_AT_ONCE = 2 ** 17
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(_BASE, -1, 2 ** 64))
_CODES = np.random.default_rng(2024).integers(1, 2 ** 63, 256, dtype=np.uint64)


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 7) -> DataFrame:
    """How often each word of at least ``least_letters`` letters occurs, with A to Z in lower case."""
    words = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch[0]:
                if text.is_valid:
                    found.update(words.findall(text.as_py().encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(length, _BASE, np.uint64)]), dtype=np.uint64)


def _spelt(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _hashes(spelt: np.ndarray) -> np.ndarray:
    return (_CODES[spelt] * _powers(spelt.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def _places(hashes: np.ndarray, start: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the four bits that it sets there."""
    h = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    bits = np.zeros_like(h)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
    return (h >> np.uint64(24)) % np.uint64(blocks) + np.uint64(start), bits


def _edits(spelt: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Position, letter put there (0: none), new length, which rows take part, and the hash of each row after the edit.

    Letters are only replaced by later ones and words only shortened: the other way round, the
    other word of the pair finds it.
    """
    length, powers = spelt.shape[1], _powers(spelt.shape[1])
    whole, before = _hashes(spelt), np.zeros(len(spelt), np.uint64)
    for at in range(length):
        own = _CODES[spelt[:, at]] * powers[at]
        for letter in LETTERS:
            fits = spelt[:, at] < letter
            if fits.any():
                yield at, letter, length, fits, whole - own + _CODES[letter] * powers[at]
        fits = spelt[:, at] != spelt[:, at - 1] if at else np.ones(len(spelt), bool)  # "aa" loses either letter alike
        yield at, 0, length - 1, fits, before + (whole - before - own) * _INVERSE
        before = before + own


def near_words(vocabulary: DataFrame, blocks_per_pass: int = BLOCKS_PER_PASS) -> DataFrame:
    """Each pair of words that differ by one inserted, deleted or replaced letter, both ways: word, n, near, near_n.

    ``vocabulary`` holds distinct words (word, n) and should be stored, as several passes read it.
    """
    ranges, blocks = {}, 0
    for row in vocabulary.groupBy(F.length("word").alias("length")).count().orderBy("length").collect():
        ranges[row["length"]] = (blocks, row["count"] // WORDS_PER_BLOCK + 1)
        blocks += ranges[row["length"]][1]

    def by_length(batch: pa.RecordBatch) -> Iterator[tuple[list[str], np.ndarray]]:
        words, groups = batch["word"].to_pylist(), {}
        for i, word in enumerate(words):
            groups.setdefault(len(word), []).append(i)
        for length, rows in groups.items():
            step = max(1, LETTERS_AT_ONCE // length)
            for start in range(0, len(rows), step):
                yield [words[i] for i in rows[start:start + step]], np.array(rows[start:start + step])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in by_length(batch):
                block, mask = _places(_hashes(_spelt(words)), *ranges[len(words[0])])
                yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(mask.view(np.int64))], names=["block", "mask"])

    filled = written(vocabulary.select("word").mapInArrow(bits, "block long, mask long")
                     .groupBy("block").agg(F.bit_or("mask").alias("mask")), "word-filter")
    positives = None
    for first in range(0, blocks, blocks_per_pass):
        part = filled.filter(F.col("block").between(first, first + blocks_per_pass - 1)).toArrow()
        table = np.zeros(min(blocks_per_pass, blocks - first), np.uint64)
        table[part["block"].to_numpy() - first] = part["mask"].to_numpy().view(np.uint64)
        sent = vocabulary.sparkSession.sparkContext.broadcast(table)

        def probe(batches: Iterator[pa.RecordBatch], first: int = first, sent=sent) -> Iterator[pa.RecordBatch]:
            table = sent.value
            covered = {length for length, (start, size) in ranges.items() if start < first + len(table) and start + size > first}
            for batch in batches:
                counts = batch["n"].to_numpy()
                for words, rows in by_length(batch):
                    if not covered & {len(words[0]), len(words[0]) - 1}:
                        continue
                    found = []
                    for at, letter, length, fits, hashes in _edits(_spelt(words)):
                        if length in covered:
                            block, mask = _places(hashes, *ranges[length])
                            block = block - np.uint64(first)  # blocks before this part wrap round to large numbers
                            fits = fits & (block < len(table))
                            fits[fits] = (table[block[fits]] & mask[fits]) == mask[fits]
                            new = chr(letter) if letter else ""
                            found += [(words[i], counts[rows[i]], words[i][:at] + new + words[i][at + 1:]) for i in np.flatnonzero(fits)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string()))],
                                                         names=["word", "n", "near"])

        probed = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        positives = probed if positives is None else positives.unionByName(probed)
    if positives is None:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = written(positives.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near-words")
    return pairs.select("word", "n", "near", "near_n").union(pairs.select("near", "near_n", "word", "n"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2,
                      times: int = 10, blocks_per_pass: int = BLOCKS_PER_PASS) -> DataFrame:
    """The words of a corpus with their usual spelling.

    Words are maximal runs of the letters A to Z and U+00C0 to U+00FF with A to Z in lower case, of at
    least ``least_letters`` letters, that occur ``least_count`` times or more.  Two words are near if
    they differ by one inserted, deleted or replaced letter.  Returns for each word its count ``n``, the
    number of near words ``n_near``, the near word ``form`` that occurs most often (ties: the first in
    code-point order) with its count ``form_n`` if that is ``times`` times ``n`` or more, else null, and
    ``root``, where following the forms ends.  Null and empty texts have no words.
    """
    vocabulary = written(word_counts(docs, text_col, least_letters).filter(F.col("n") >= least_count), "vocabulary")
    best = (near_words(vocabulary, blocks_per_pass).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    common = -F.col("best.less") >= times * F.col("n")
    words = written(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "word-forms")
    # Counts grow at each form, so a chain of forms is as long as the number of times that they can.
    most, longest = words.agg(F.max("n")).first()[0] or 0, 0
    while most >= least_count * times and longest < 64:
        most, longest = most // times if times > 1 else most, longest + 1
    roots = words.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(longest - 1, 0).bit_length()):
        roots = written(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
