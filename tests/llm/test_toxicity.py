"""Toxic terms in every script, against plain edit distances; made-up words stand for abuse."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from topicframe.llm import toxicity, words


def edits(term: str, word: str) -> int:
    """The fewest edits between the term and any beginning of the word."""
    row = list(range(len(word) + 1))
    for i, a in enumerate(term):
        new = [i + 1]
        for j, b in enumerate(word):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_matches_equal_edit_distances_in_all_scripts():
    rng = random.Random(3)
    terms = ["grobnak", "идиот", "ñolpér", "vilpert"]
    lexicon = toxicity.Lexicon(terms, [1.0] * len(terms))
    texts = ["grobnäk", "gröbnak", "грobnak", "ИДИОТ", "Идиотка", "ÑOLPÉR", "nolpér", "x"]
    for _ in range(2000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "ж", "a", "é", "漢", "N"])
        texts.append("".join(word) + rng.choice(["", "s", "ые"]) or "x")
    _, data, bounds = next(words.slices(pa.array(texts)))
    found = {word: (term, share) for word, _, term, share, _ in lexicon.match(words.find_words(data, bounds), bounds)}
    for i, text in enumerate(texts):
        least = min(edits(t, text.lower()) for t in terms)
        assert (i in found) == (least <= 1), text
        if i in found:
            assert (found[i][1] == 1) == (least == 0), text


def test_texts_that_share_boilerplate_all_count(spark):
    rng = random.Random(5)
    footer = " ".join(f"footer{k}" for k in range(40))
    rows = [(i, " ".join(rng.choices([f"w{k}" for k in range(300)], k=60)) + " " + footer, int(i % 4 == 0)) for i in range(200)]
    copies = [(1000 + i, rows[0][1] + f" copy{i}", rows[0][2]) for i in range(50)]
    odd = [(2000, None, 0), (2001, "", 1)]
    sample = spark.createDataFrame(rows + copies + odd, "doc_id long, text string, toxic int").repartition(4)
    assert sorted(r.doc_id for r in toxicity.without_copies(sample).collect()) == [*range(200), 2000, 2001]
    assert toxicity.without_copies(sample.limit(0)).count() == 0


def test_characters_of_all_widths():
    text = "aÉß漢😀İ ʼn"
    chars = words.find_characters(np.frombuffer(text.encode(), np.uint8))
    assert chars.text(0, len(text)) == "aéß漢😀İ ʼn" and chars.is_letter.tolist() == [c.isalpha() for c in text]
