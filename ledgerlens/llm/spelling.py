"""Words that are one edit apart, and the common spelling that a rare one stands for.

One inserted, deleted or replaced character changes how often each character
occurs in a word by little: one count goes up by one, or one goes down by one,
or both. So words are points in the space of their character counts, and the
neighbours of a word lie in a tiny box around it. K-d trees over these points,
one for each word length, find them: a first tree cuts all words into cells
that Spark deals to tasks, and each task searches its cell with a finer tree.
Only words found in that way are compared character by character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

CAPITALS, SMALL_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Characters are counted by their code point modulo this number. Characters that share a count only make
#: the search less selective.
COUNTS = 64

#: Words in a cell of the first tree, about, and in a leaf of a task's own tree, at most.
CELL_WORDS, LEAF_WORDS = 16_384, 64

#: The first tree is fitted to so many words, about, of at most so many characters. This bounds its size;
#: every word is searched all the same.
SAMPLE_WORDS, SAMPLE_LENGTH = 100_000, 64

#: Pairs of words compared at once.
COMPARED = 1 << 22


class Branch(NamedTuple):
    """Words with at most `cut` of the counted `character` are below `fewer`, all others below `more`."""

    character: int
    cut: int
    fewer: Branch | np.ndarray
    more: Branch | np.ndarray


def word_rows(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """Rows (doc_id, word) for every run of Latin letters in every text; only A-Z become small letters.

    Runs under `shortest` letters are left out. Documents without text have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, SMALL_LETTERS))


def grow(counts: np.ndarray, rows: np.ndarray, most: int) -> Branch | np.ndarray:
    """A k-d tree whose leaves hold at most `most` of the rows, or more where all their counts are equal."""
    if len(rows) > most:
        part = counts[rows]
        character = int(part.var(axis=0).argmax())
        values = part[:, character]
        if values.min() < values.max():
            cut = min(int(np.median(values)), int(values.max()) - 1)
            fewer = values <= cut
            return Branch(character, cut, grow(counts, rows[fewer], most), grow(counts, rows[~fewer], most))
    return rows


def leaves_in_reach(
        tree: Branch | np.ndarray, counts: np.ndarray, added: int, removed: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each leaf: the rows of `counts` that get into its box by these edits, and which of them lie in it.

    `added` and `removed` bound by how much single counts may go up and down in all.
    """
    none = np.zeros(len(counts), np.int32)
    waiting = [(tree, np.arange(len(counts)), none, none, {})]
    while waiting:
        node, rows, up, down, box = waiting.pop()
        if not len(rows):
            continue
        if not isinstance(node, Branch):
            yield node, rows, (up == 0) & (down == 0)
            continue
        value = counts[rows, node.character].astype(np.int32)
        low, high = box.get(node.character, (0, np.iinfo(np.int32).max))
        less = down + np.maximum(value - node.cut, 0) - np.maximum(value - high, 0)
        more = up + np.maximum(node.cut + 1 - value, 0) - np.maximum(low - value, 0)
        for side, fits, ups, downs, edges in (
                (node.fewer, less <= removed, up, less, (low, node.cut)),
                (node.more, more <= added, more, down, (node.cut + 1, high))):
            waiting.append((side, rows[fits], ups[fits], downs[fits], box | {node.character: edges}))


def characters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return codes.astype(np.uint8) if codes.max() < 256 else codes


def character_counts(codes: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(codes), COUNTS), np.int32)
    rows = np.arange(len(codes))
    for column in codes.T:
        counts[rows, column % COUNTS] += 1
    return counts


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words and others that differ by one edit; others are as long or one character longer."""
    length = words.shape[1]
    number = np.min_scalar_type(length + 1)

    def agreeing(part: np.ndarray, columns: range, shift: int, in_a_row: bool) -> np.ndarray:
        """How many of the columns agree, or how many of them before the first that does not."""
        total, going = np.zeros((part.shape[1], len(others)), number), True
        for column in columns:
            alike = part[column][:, None] == by_column[column + shift]
            going = alike & going if in_a_row else alike
            total += going
        return total

    found, by_column = [], np.ascontiguousarray(others.T)
    step = max(1, COMPARED // max(1, len(others)))
    for first in range(0, len(words), step):
        part = np.ascontiguousarray(words[first : first + step].T)
        if others.shape[1] == length:
            near = agreeing(part, range(length), 0, False) == length - 1
        else:
            before = agreeing(part, range(length), 0, True)
            near = agreeing(part, range(length - 1, -1, -1), 1, True) >= length - before
        a, b = np.nonzero(near)
        found.append((a + first, b))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _deal(trees: dict[int, Branch | np.ndarray]):
    """Send every word to the cells where its neighbours of the same length and one longer can be."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in batch.groupby(batch["word"].str.len()):
                counts = character_counts(characters(list(words["word"])))
                for target, removed in ((length, 1), (length + 1, 0)):
                    tree = trees.get(target, np.zeros(1, np.int64))
                    for leaf, rows, inside in leaves_in_reach(tree, counts, 1, removed):
                        yield words.iloc[rows].assign(length=target, cell=leaf[0], lives_here=inside & (target == length))

    return deal


def _neighbours_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """For each word of a cell: how many neighbours it has here, and the most frequent of them."""
    words, counts, lives_here = cell["word"].to_numpy(object), cell["n"].to_numpy(), cell["lives_here"].to_numpy()
    rank = np.empty(len(words), np.int64)
    rank[np.lexsort((words, -counts))] = np.arange(len(words))
    lengths = cell["word"].str.len().to_numpy()
    own = np.flatnonzero(lives_here)
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(own):
        own_codes = characters(list(words[own]))
        tree = grow(character_counts(own_codes), np.arange(len(own)), LEAF_WORDS)
        for length in np.unique(lengths):
            some = np.flatnonzero(lengths == length)
            codes = characters(list(words[some]))
            same = length == own_codes.shape[1]
            for leaf, rows, _ in leaves_in_reach(tree, character_counts(codes), 1, int(same)):
                a, b = one_edit_apart(codes[rows], own_codes[leaf])
                a, b = some[rows[a]], own[leaf[b]]
                pairs += [(a, b)] if same else [(a, b), (b, a)]
    word, near = (np.concatenate(rows) for rows in zip(*pairs))
    order = np.lexsort((rank[near], word))
    word, first, n_near = np.unique(word[order], return_index=True, return_counts=True)
    best = near[order][first]
    return pd.DataFrame({"word": words[word], "form": words[best], "form_n": counts[best], "n_near": n_near})


def nearest_words(words: DataFrame) -> DataFrame:
    """Rows (word, n_near, form, form_n) for all words of a stored table (word, n) with a neighbour one edit away.

    `form` is the neighbour of largest n, the first in code-point order among equals.
    """
    part = max(1, -(-words.count() // SAMPLE_WORDS))
    some = (F.pmod(F.xxhash64("word"), F.lit(part)) == 0) & (F.char_length("word") <= SAMPLE_LENGTH)
    sample = words.where(some).select("word").toPandas()
    trees = {}
    for length, alike in sample.groupby(sample["word"].str.len()):
        counts = character_counts(characters(list(alike["word"])))
        trees[int(length)] = grow(counts, np.arange(len(alike)), max(1, CELL_WORDS // part))
    dealt = words.mapInPandas(_deal(trees), "word string, n long, length int, cell long, lives_here boolean")
    found = dealt.groupBy("length", "cell").applyInPandas(
        _neighbours_in_cell, "word string, form string, form_n long, n_near long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def last_forms(links: DataFrame, longest: int) -> DataFrame:
    """Rows (word, root): where the links (word, form) lead in the end; no path is over `longest` links."""
    roots = stored(links.select("word", F.col("form").alias("root")), "roots")
    reached = 1
    while reached < longest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        reached *= 2
    return roots


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for all different words of a table with a row for each occurrence.

    Words under `shortest` characters or `least` occurrences are left out, NULL and
    empty ones too. `n` counts a word's occurrences and `n_near` the words one edit
    away. `form` is the most frequent of these if it occurs at least `times` as often
    as the word; ties go to the first in code-point order. `root` follows the forms to
    the last one and is the word itself if it has none. Other columns are not used; no
    words give no rows.
    """
    counted = stored(
        words.where(F.char_length("word") >= max(1, shortest)).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least),
        "words")
    near = counted.join(nearest_words(counted), "word", "left")
    known = F.col("form_n") >= times * F.col("n")
    near = stored(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("form")).alias("form"), F.when(known, F.col("form_n")).alias("form_n")), "near-words")
    # Along a path of forms the count grows by `times` with each step.
    steps, most = 0, (counted.agg(F.max("n")).first()[0] or 0) // max(1, least)
    while most >= times:
        steps, most = steps + 1, most // times
    roots = last_forms(near.where("form IS NOT NULL"), steps)
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
