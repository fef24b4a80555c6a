"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerlens.llm import spelling
from ledgerlens.llm.spelling import spelling_variants, word_rows
from tests.llm.texts import no_documents, odd_documents


def edits(word, alphabet):
    shorter = {word[:i] + word[i + 1 :] for i in range(len(word))}
    replaced = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in alphabet}
    longer = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in alphabet}
    return (shorter | replaced | longer) - {word}


def expected_rows(words, shortest=7, least=2, times=10):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= shortest and n >= least}
    alphabet = set("".join(counts))
    forms, rows = {}, []
    for word, n in counts.items():
        near = sorted((-counts[x], x) for x in edits(word, alphabet) if x in counts)
        form = near[0][1] if near and -near[0][0] >= times * n else None
        forms[word] = form
        rows.append([word, form, n, len(near), counts.get(form)])
    for row in rows:
        root = row[0]
        while forms[root]:
            root = forms[root]
        row.insert(2, root)
    return sorted(map(tuple, rows))


def made_up_words(seed):
    """Random words, made up for the test, with misspelt copies of several steps, ties and anagrams."""
    pick = random.Random(seed)
    words = [None, "", "short", "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa"]
    for _ in range(250):
        word, n = "".join(pick.choices("abcdeé", k=pick.choice([7, 7, 8, 9, 12]))), pick.choice([2, 3, 30, 400])
        while n >= 2:
            words += [word] * n
            place, n = pick.randrange(len(word)), n // pick.choice([9, 10, 12])
            word = word[:place] + pick.choice(["", "x", "é", "a"]) + word[place + pick.randrange(2) :]
    words += ["".join(pick.sample("anagram", 7)) for _ in range(400)] + ["z" * 3000, "z" * 3000, "z" * 3001, "z" * 3001]
    return words


@pytest.mark.parametrize("cell, sample", [(4096, 100_000), (20, 100_000), (20, 60)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, cell, sample):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample)
    words = made_up_words(cell + sample)
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(4)
    found = [tuple(r) for r in spelling_variants(table).collect()]
    assert sorted(found) == expected_rows(words)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Naïveté ABCDEFG, abcdefgh1ÉCOLIERS sixsix"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, word_rows(docs).collect())) == [(1, "abcdefg"), (1, "abcdefgh"), (1, "naïveté"), (1, "Écoliers")]
    assert spelling_variants(word_rows(odd_documents(spark))).where("word = 'example'").first()["n"] == 3
    assert spelling_variants(word_rows(no_documents(spark))).count() == 0
