"""Quality rules: repetition counts and n-gram perplexity within a band for each language.

The language model is a modified Kneser-Ney model of the characters inside words.
Spark counts every word of the corpus, cuts the distinct words into n-grams, and
computes the model's probabilities with grouped sums. Those of common n-grams reach
the tasks as sorted arrays of hashes. Rare n-grams, whose number grows with the corpus,
stay in a table that is joined to the texts that hold them. One model covers all languages, so a text that quotes
another language is no surprise to it. A document is rejected when its perplexity
per word lies below or above the band of its language.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import SPACE, Words, find_words, hash_spans, shingles, text_slices

ORDER = 4
START, END = "\x02", "\x03"
#: An n-gram is common if it is at least one in so many, so there are no more common ones than that.
COMMON = 1 << 22
REPEAT_WIDTH = 8
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Distance from a language's median loss per word to either end of its band, in
#: interquartile ranges. Texts of few words vary more: the band is twice as wide at
#: a third of BAND_WORDS.
BAND_REACH = 2.5
BAND_WORDS = 100
#: A language with fewer different documents takes the band of all languages.
BAND_ROWS = 50

STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_loss double")


class Model(NamedTuple):
    """The natural logarithm of n-gram probabilities: of common ones by sorted key, of others as rows (key, log_p)."""

    keys: np.ndarray
    log_probabilities: np.ndarray
    rare: DataFrame


def ngram_probabilities(words: DataFrame, order: int = ORDER) -> DataFrame:
    """Rows (gram, n, p) of an interpolated modified Kneser-Ney model.

    `words` has word and n, how often the word occurs. Every n-gram that the
    words hold is listed, so scoring the counted corpus never has to back off.
    """
    padded = F.concat(F.lit(START * (order - 1)), "word", F.lit(END))
    grams = words.select(
        "n", F.explode(F.transform(
            F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(order)))).alias("gram"))
    levels = [stored(grams.groupBy("gram").agg(F.sum("n").alias("n")), "grams")]
    for _ in range(order - 1):
        # A shorter n-gram counts the different characters that come before it.
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n")))
    model = None
    for level in reversed(levels):
        taken = _discount(level)
        counted = level.select(
            "gram", "n", taken.alias("taken"), F.expr("substring(gram, 1, length(gram) - 1)").alias("context"),
            F.expr("substring(gram, 2)").alias("shorter"))
        totals = counted.groupBy("context").agg(
            F.sum("n").alias("total"), F.sum("taken").alias("spare"), F.count("*").alias("followers"))
        counted = counted.join(totals, "context")
        if model is None:
            counted = counted.withColumn("shorter_p", 1 / (F.col("followers") + 1))
        else:
            counted = counted.join(model.select(F.col("gram").alias("shorter"), F.col("p").alias("shorter_p")), "shorter")
        model = counted.select(
            "gram", "n", ((F.col("n") - F.col("taken") + F.col("spare") * F.col("shorter_p")) / F.col("total")).alias("p"))
    return model


def _discount(level: DataFrame) -> Column:
    """What the model takes from n-grams seen once, twice, or three times and more."""
    often = level.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    base = often[0] / (often[0] + 2 * often[1]) if often[0] else 0.5
    amounts = [
        min(max(k - (k + 1) * base * often[k] / often[k - 1], 0.0), float(k)) if often[k - 1] else k / 2
        for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, amounts[0]).when(F.col("n") == 2, amounts[1]).otherwise(amounts[2])


def _hash_grams(batches):
    for batch in batches:
        grams = [g.encode() for g in batch.column(0).to_pylist()]
        lengths = np.array([len(g) for g in grams], np.int64)
        ends = np.cumsum(lengths)
        keys = hash_spans(np.frombuffer(b"".join(grams), np.uint8), ends - lengths, ends)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *batch.columns[1:]], ["key", "n", "log_p"])


def fit_model(docs: DataFrame, common: int = COMMON) -> Model:
    """Count all words of `docs` (column text) and return the language model with every n-gram in them."""
    words = stored(
        docs.select(F.explode(F.split("text", "[ \t-\r]+")).alias("word")).where("word <> ''")
        .groupBy("word").agg(F.count("*").alias("n")), "words")
    grams = stored(
        ngram_probabilities(words).select("gram", "n", F.ln("p").alias("log_p"))
        .mapInArrow(_hash_grams, "key long, n long, log_p double"), "model")
    least = (grams.agg(F.sum("n")).first()[0] or 0) / common
    rows = grams.where(F.col("n") >= least).select("key", "log_p").toPandas()
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Model(keys[order], rows["log_p"].to_numpy(np.float64)[order], grams.where(F.col("n") < least).select("key", "log_p"))


def _find(keys: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where each gram stands in the sorted keys or would follow; hashes are even, so their first bits tell nearly."""
    shift = np.uint64(64 - len(keys).bit_length())
    at = np.searchsorted(keys, np.arange(1 << len(keys).bit_length(), dtype=np.uint64) << shift)[grams >> shift]
    while (below := keys[np.minimum(at, len(keys) - 1)] < grams).any() and (at < len(keys))[below].any():
        at += below
    return np.minimum(at, len(keys) - 1)


def _word_losses(
        words: Words, first: np.ndarray, keys: np.ndarray, log_probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the common n-grams lose in each word at positions `first`, and its other n-grams: how many, and their keys."""
    lengths = words.ends[first] - words.starts[first]
    sizes = lengths + ORDER
    heads = np.concatenate(([0], np.cumsum(sizes)))
    data = np.full(heads[-1], ord(START), np.uint8)
    data[heads[1:] - 1] = ord(END)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    data[place + np.repeat(heads[:-1] + ORDER - 1, lengths)] = words.data[place + np.repeat(words.starts[first], lengths)]
    # An n-gram ends with each character that follows the padding.
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    word = np.searchsorted(heads, characters, "right") - 1
    whole = np.flatnonzero(word[: len(word) - ORDER + 1] == word[ORDER - 1 :])
    after = np.append(characters, len(data))
    grams = hash_spans(data, characters[whole], after[whole + ORDER])
    word = word[whole]
    if not len(keys):
        return np.zeros(len(first)), np.bincount(word, minlength=len(first)), grams.view(np.int64)
    at = _find(keys, grams)
    known = keys[at] == grams
    losses = np.bincount(word, np.where(known, -log_probabilities[at], 0.0), len(first))
    return losses, np.bincount(word[~known], minlength=len(first)), grams[~known].view(np.int64)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of runs that start at `starts`, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside runs of 8 words that the text holds twice or more."""
    if len(hashes) <= REPEAT_WIDTH:
        return 0
    _, inverse, counts = np.unique(shingles(hashes, REPEAT_WIDTH), return_inverse=True, return_counts=True)
    if len(counts) == len(inverse):
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(counts[inverse] > 1)
    edges[starts] += 1
    edges[starts + REPEAT_WIDTH] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    return len(lines) - len(set(lines))


def text_statistics(texts: pa.Array, keys: np.ndarray, log_probabilities: np.ndarray) -> pa.StructArray:
    """The columns named in STATISTICS for each text, and the keys of n-grams that log_loss leaves out.

    A NULL text has no words.
    """
    parts, rare = [], []
    for _, part in text_slices(texts):
        words = find_words(part)
        counts = np.diff(words.bounds)
        row = np.repeat(np.arange(len(part)), counts)
        _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(first):
            losses, others, grams = _word_losses(words, first, keys, log_probabilities)
            losses, sizes = losses[inverse], others[inverse]
            grams = grams[_runs((np.cumsum(others) - others)[inverse], sizes)]
        else:
            losses, sizes, grams = np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)
        rare.append((np.bincount(row, sizes, len(part)).astype(np.int64), grams))
        raw = [t or b"" for t in part.cast(pa.large_binary()).to_pylist()]
        ends = np.cumsum([0] + [len(t) for t in raw])
        inside = np.concatenate(([0], np.cumsum(~SPACE[words.data] & ((words.data & 0xC0) != 0x80))))
        symbols = np.concatenate(([0], np.cumsum(SYMBOLS[words.data])))
        parts.append((
            counts, np.diff(inside[ends]), np.diff(symbols[ends]), [_repeated_lines(t) for t in raw],
            [_repeated_words(words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])],
            np.bincount(row, losses, len(part))))
    names = [field.split()[0] for field in STATISTICS.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.float64()]
    columns = [
        pa.array(np.concatenate([np.asarray(p[k]) for p in parts]) if parts else [], kind) for k, kind in enumerate(kinds)]
    ends = np.cumsum(np.concatenate([[0], *(sizes for sizes, _ in rare)])).astype(np.int32)
    others = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *(grams for _, grams in rare)])))
    return pa.StructArray.from_arrays([*columns, others], [*names, "rare"])


def scored_texts(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with text_id and a struct column `statistics` in place of column text."""
    shared = docs.sparkSession.sparkContext.broadcast((model.keys, model.log_probabilities))

    @partial(F.arrow_udf, returnType=f"{STATISTICS}, rare array<long>")
    def statistics(text: pa.Array) -> pa.Array:
        return text_statistics(text, *shared.value)

    scored = stored(
        docs.withColumns({"text_id": _text_id(), "statistics": statistics.asNondeterministic()("text")}).drop("text"), "scored")
    rare = (
        scored.select("text_id", "statistics.rare").where(F.size("rare") > 0).distinct()
        .select("text_id", F.explode("rare").alias("key")).join(model.rare, "key")
        .groupBy("text_id").agg(F.sum("log_p").alias("rare_log_p")))
    loss = F.col("statistics.log_loss") - F.coalesce("rare_log_p", F.lit(0.0))
    return scored.join(rare, "text_id", "left").withColumn(
        "statistics", F.col("statistics").dropFields("rare").withField("log_loss", loss)).drop("rare_log_p")


def _text_id() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.xxhash64(text, F.length(text))


def perplexity_bands(scored: DataFrame) -> DataFrame:
    """Rows (lang, middle, spread) of the loss per word, and one with a NULL language for all others.

    The spread lies between the quartiles, which noise in less than a quarter of the texts does not reach.
    Copies of a text count once, so a text that many rows repeat does not set the band.
    """
    losses = scored.where(F.col("n_words") >= MIN_WORDS).select(
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), "n_words", "log_loss").distinct()
    quartiles = F.percentile_approx(F.col("log_loss") / F.col("n_words"), [0.25, 0.5, 0.75], 10_000)
    bands = losses.cube("lang").agg(F.count("*").alias("n"), quartiles.alias("quartiles"))
    return bands.where(F.col("lang").isNull() | (F.col("n") >= BAND_ROWS)).select(
        "lang", F.col("quartiles")[1].alias("middle"), (F.col("quartiles")[2] - F.col("quartiles")[0]).alias("spread"))


def with_verdict(docs: DataFrame, bands: DataFrame) -> DataFrame:
    """`docs` with `base_failed` (too short or repetitive) and `kept`, from column statistics."""
    bands = stored(bands, "bands")
    everywhere = bands.where("lang IS NULL").first()
    own = bands.where("lang IS NOT NULL").select(F.col("lang").alias("band_lang"), "middle", "spread")
    judged = docs.join(own, F.coalesce(F.col("lang").cast("string"), F.lit("")) == F.col("band_lang"), "left")
    middle, spread = (
        F.coalesce(name, F.lit(everywhere[name] if everywhere else None), F.lit(0.0)) for name in ("middle", "spread"))
    s = F.col("statistics")
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])
    reach = BAND_REACH * spread * F.sqrt(1 + BAND_WORDS / F.greatest(s["n_words"], F.lit(1)))
    inside = F.abs(s["log_loss"] / F.greatest(s["n_words"], F.lit(1)) - middle) <= reach + 1e-9
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & inside).drop("band_lang", "middle", "spread")


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts in STATISTICS, base_failed and kept.

    Words are runs of characters other than space and tab to carriage return. base_failed
    marks fewer than 20 words, or more than 30 % of the words inside runs of 8 words that
    the text repeats. kept is false for those and for texts outside the perplexity band of
    their language. A NULL or empty text has no words and fails; a NULL language is a
    language of its own; repeated rows are judged one by one; other columns are ignored.
    """
    scored = stored(scored_texts(docs.select("doc_id", "lang", "text"), fit_model(docs)), "judged")
    bands = perplexity_bands(scored.select("lang", "statistics.*"))
    return with_verdict(scored, bands).select("doc_id", "statistics.*", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that judge_documents keeps, with all their columns."""
    scored = stored(scored_texts(docs.select("lang", "text"), fit_model(docs)), "judged")
    judged = with_verdict(scored, perplexity_bands(scored.select("lang", "statistics.*")))
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    rejected = judged.where(~F.col("kept")).select("text_id", lang.alias("text_lang")).distinct()
    rows = docs.select(F.struct("*").alias("row"), _text_id().alias("text_id"), lang.alias("text_lang"))
    return rows.join(rejected, ["text_id", "text_lang"], "left_anti").select("row.*")
