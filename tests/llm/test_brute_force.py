"""Corpus measures against plain Python that looks at every word, pair and place."""

import random
import re

import pytest

from haulpath.llm import licenses, near_duplicates, quality_rules

SPACES = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, n_words string, kept int"


def small_letters(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def odd_texts(seed, vocabulary, count):
    """Made-up texts of few different words, so that phrases and lines repeat."""
    pick = random.Random(seed)
    gaps = [" ", " ", " ", "  ", "\n", "\n\n", "\t", " ", "\r\n", "-"]
    made = ["".join(pick.choice(vocabulary) + pick.choice(gaps) for _ in range(pick.randint(0, 60))) for _ in range(count)]
    return [None, "", " \n ", *made, *made[:5]]


def documents(spark, texts):
    # The other columns have names that the results use too.
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)


def test_components_equal_those_of_all_pairs(spark):
    pick = random.Random(11)
    texts = [None, "", "one", "ONE", "two words", "Two  Words"]
    for _ in range(12):
        base = [f"w{pick.randint(0, 400)}" for _ in range(pick.randint(20, 120))]
        for _ in range(10):
            changed = [f"x{pick.randint(0, 9)}" if pick.random() < 0.05 else word for word in base]
            texts.append(" ".join(changed))
    texts += texts[10:50:4]
    sets = []
    for text in texts:
        words = re.findall(SPACES, small_letters(text))
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    component = list(range(len(texts)))
    for b, second in enumerate(sets):
        for a, first in enumerate(sets[:b]):
            if first and 100 * len(first & second) >= 80 * len(first | second) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = near_duplicates.link(documents(spark, texts), width=2).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == [(i, len(sets[i]), component[i]) for i in range(len(texts))]


def test_licence_phrases_are_counted_at_every_place(spark):
    phrases = {"mit license": "mit", "cc by": "cc-by", "gnu general public license": "gpl"}
    texts = odd_texts(12, ["MIT", "license", "cc", "BY", "gnu general", "Public", "License,", "mit license", "été", "x1"], 80)
    found = licenses.scan(documents(spark, texts), phrases=phrases).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small_letters(text))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places] or [None]
        labels = ",".join(sorted({label for _, label in places}))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (len(words), len(places), min(starts), max(starts), labels)


@pytest.mark.parametrize("vocabulary", [["a", "b", "c#"], ["river", "stone", "<b>", "\U0001f642", "100%", "tree.", "road", "light", "wind", "fish"]])
def test_quality_measures_of_repeating_texts(spark, vocabulary):
    texts = odd_texts(13, vocabulary, 80)
    rows = {r.document.doc_id: r for r in quality_rules.judge(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, row = text or "", rows[i]
        words = re.findall(SPACES, text)
        lines = [line for line in text.split("\n") if re.search(SPACES, line)]
        windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
        repeated = {at + k for at, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
        measured = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert measured == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
