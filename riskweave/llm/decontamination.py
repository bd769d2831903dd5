"""Finds benchmark questions in documents, also with other numbers, names or units.

Only DataFrame functions are used.  Numbers, names and units become typed
placeholders, so a question and its re-parameterised forms share their template.
Templates are compared by windows of five words.  A document leaks an item if it
holds most of the item's windows in places where the values of the item's slots are
consistent: the same value of the question always became the same value.

A capitalised word that starts a sentence may be a name or not.  So texts are compared
twice, with such words as they are and as names, and the better result counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.session import ensure_checkpoint_dir

#: Words that count as units where they follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hours? minutes? seconds? days? weeks? months? years? "
         "meters? metres? miles? foot feet inch(?:es)? (?:kilo)?grams? lit(?:er|re)s? dollars? cents? euros? percent degrees?").split()
#: Windows of benchmark items that go to every task at once (about 100 MB); more items take more passes.
WINDOWS_PER_PASS = 1_000_000
NAME, NUMBER, UNIT, START = "\u0001", "\u0002", "\u0003", "\u0004"
_BETWEEN_WORDS = r"(?:[^\p{L}\p{N}.,\x01-\x04]|(?<!\p{N})[.,]|[.,](?!\p{N}))+"


def _marked(text: Column) -> Column:
    """The text with a mark before each name, number and unit, and before other capitalised words.

    A name is a capitalised word that continues a sentence: it follows a lower-case word or a comma.
    """
    # each pattern starts with a character, so most of the text is passed over quickly
    text = F.regexp_replace(text, rf"(\p{{N}}) ?((?i:{'|'.join(UNITS)}))(?![\p{{L}}\p{{N}}])", f"$1 {UNIT}$2")
    text = F.regexp_replace(text, r"\p{N}(?<![\p{L}\p{N}].)(?<!\p{N}[.,].)", f"{NUMBER}$0")
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll},;]\s.)(?=\p{Ll})", f"{NAME}$0")
    return F.regexp_replace(text, r"\p{Lu}(?<![\p{L}\p{N}\x01-\x03].)(?=\p{Ll})", f"{START}$0")


def _words(marked: Column) -> Column:
    """The words with their marks, in lower case."""
    return F.filter(F.split(F.lower(marked), _BETWEEN_WORDS), lambda w: w != "")


def _template(word: Column) -> Column:
    """Only the mark of a name, number or unit; other words as they are, sentence starts without their mark."""
    return (F.when(word < START, F.substring(word, 1, 1))  # the other marks come before this one
            .when(word.startswith(START), F.substring(word, 2, 1_000_000)).otherwise(word))


def _windows(texts: DataFrame, keep: str, size: int) -> DataFrame:
    """One row per window of ``size`` words and template: ``at``, its ``window`` hash, its ``hash``, whether only
    names at sentence starts tell the two apart (``named``), and the ``words`` of the whole text.

    Words are hashed once.  What follows the explosion is generated code that reads the arrays in place,
    so a row is only built for a window that a later join keeps.  The outer explosion keeps the optimizer
    from testing for empty texts first, which would mark and split every text twice.
    """
    name = F.xxhash64(F.lit(NAME))
    named = F.zip_with("words", "plain", lambda w, h: F.when(w.startswith(START), name).otherwise(h))

    def window(column: str) -> Column:
        return F.xxhash64(*[F.get(column, F.col("at") + k) for k in range(size)])

    return (texts.select(keep, "words", F.transform("words", lambda w: F.xxhash64(_template(w))).alias("plain"))
            .select(keep, "words", "plain", named.alias("other"))
            .select(keep, "words", "plain", "other", F.posexplode_outer("plain").alias("at", "word"))
            .filter(F.col("at") <= F.size("plain") - size)
            .select(keep, "words", "at", window("plain").alias("window"), window("other").alias("other"))
            .select(keep, "words", "at", "window", F.posexplode(  # they differ only near sentence starts
                F.when(F.col("window") == F.col("other"), F.array("window")).otherwise(F.array("window", "other"))).alias("named", "hash")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", window: int = 5,
                    least: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it leaks, with ``containment`` and ``n_windows``.

    ``containment`` is the share of the item's different template windows that the
    document holds with consistent slot values, at least ``least``.  Null and empty
    texts leak nothing, and items of fewer than ``window`` words cannot be told from
    chance and are never reported.  Repeated items, and rows that repeat an id, count
    as one.  Documents without a leak have no row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own_words = F.slice("words", F.col("at") + 1, window)
    items = (_windows(benchmark.select(F.col(item_col).alias("item"), _words(_marked(F.col(item_text_col))).alias("words")), "item", window)
             .select("item", "at", "window", "named", "hash",
                     F.transform(own_words, lambda w: F.translate(w, START, NAME)).alias("item_values"),
                     F.transform(own_words, lambda w: F.translate(w, START, "")).alias("sure_values"))
             .distinct().checkpoint())
    passes = max(1, -(-items.count() // WINDOWS_PER_PASS))
    texts = docs.select(F.col(id_col).alias("id"), _words(_marked(F.col(text_col))).alias("words"))
    candidates = _windows(texts, "id", window).select("id", "words", F.col("at").alias("doc_at"), "hash")

    def found(part: int) -> DataFrame:
        some = items.filter(F.pmod(F.xxhash64("hash"), F.lit(passes)) == part)
        return (candidates.join(F.broadcast(some), "hash")  # at most about WINDOWS_PER_PASS rows
                .select("id", "item", "window", "named", (F.col("doc_at") - F.col("at")).alias("shift"),
                        "item_values", "sure_values", F.slice("words", F.col("doc_at") + 1, window).alias("doc_values")))

    hits = reduce(DataFrame.unionByName, map(found, range(passes))).checkpoint()
    # windows without a sentence start as a name count in both comparisons
    hits = hits.withColumn("names", F.explode(F.when(F.col("named") == 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))))
    place = ["id", "item", "shift", "names"]
    values = F.when(F.col("names") == 1, F.col("item_values")).otherwise(F.col("sure_values")).alias("item_values")
    slots = (hits.select(*place, values, "doc_values")
             .select(*place, F.explode(F.arrays_zip("item_values", "doc_values")).alias("s"))
             .filter(F.col("s.item_values").rlike("^[\\x01-\\x03]")))
    value = F.translate("s.doc_values", NAME + NUMBER + UNIT + START, "")
    unlike = (slots.groupBy(*place, "s.item_values").agg(F.min(value).alias("a"), F.max(value).alias("b"))
              .filter("a <> b").select(*place).distinct())
    sizes = items.groupBy("item").agg(F.countDistinct("window").alias("n_windows"))
    return (hits.join(unlike, place, "left_anti").select("id", "item", "names", "window").distinct()
            .groupBy("id", "item", "names").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("id", "item").agg(F.max("n").alias("n"))
            .join(sizes, "item").withColumn("containment", F.col("n") / F.col("n_windows"))
            .filter(F.col("containment") >= least)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "containment", "n_windows"))
