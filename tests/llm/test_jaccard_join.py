"""Near-copy groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlens.llm.jaccard_join import keep_one_of_each_group, near_duplicate_groups


def shingle_set(text, width):
    words = [w for w in re.split("[\x20\x09-\x0d]+", "".join(c.lower() if c < "\x7f" else c for c in text or "")) if w]
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()


def groups_by_pairs(texts, percent, width):
    sets = [shingle_set(t, width) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def made_up_texts(seed):
    """Random words, made up for the test: edited copies, chains of edits, short and empty texts."""
    pick = random.Random(seed)
    vocabulary = [f"W{n}" for n in range(400)]
    texts = [None, "", " \n", "one", "ONE", "É one", "é one", "a b c", "a b c", "a b c d"]
    for _ in range(40):
        words = pick.choices(vocabulary, k=pick.choice([4, 5, 8, 12, 20, 40, 120, 400]))
        if pick.random() < 0.5:
            words = ["the", "same", "first", "few", "words", "of", "every", "text"] + words
        for _ in range(pick.choice([1, 2, 3, 8])):
            texts.append(" ".join(words))
            for _ in range(pick.randrange(4)):
                words = list(words)
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
    return texts


@pytest.mark.parametrize("percent, width", [(85, 4), (80, 5), (60, 2)])
def test_equals_comparison_of_all_pairs(spark, percent, width):
    texts = made_up_texts(percent)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = near_duplicate_groups(docs, percent, width).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == groups_by_pairs(texts, percent, width)


def test_keeps_one_row_of_each_group(spark):
    texts = made_up_texts(3)
    rows = [(i, t, i % 7, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[20:40], "doc_id long, text string, size int, key string")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    group = {i: g for i, _, g in groups_by_pairs(texts, 80, 5)}
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(group[i] for i in ids) == sorted(set(group.values()))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert keep_one_of_each_group(docs).count() == 0
