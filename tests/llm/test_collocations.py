"""Collocations against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from custlens.llm import collocations


def brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", small):
            words = re.findall(r"[^ \t]+", piece)
            totals[language] += len(words)
            for size in range(1, 6):
                counts[language].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for language, f in counts.items():
        listed, n = [], totals[language]
        whole = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in whole.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and f[q[i:j]] == a}
        for p, a in whole.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(language, rank, p.decode(), -a, l, r, n, -score)
                   for rank, (score, a, p, l, r) in enumerate(sorted(listed)[:top], 1)]
    return result


@pytest.fixture(scope="module")
def rows():
    random.seed(11)
    words = ["the", "of", "The", "é", "New", "york", "city", "don't", "x-ray", "日本", "a", "b"]
    fixed = ["New York city hall", "in spite of it", "once upon a time there was"]
    made = []
    for i in range(2500):
        text = " ".join(random.choice(fixed) if random.random() < 0.1 else random.choice(words)
                        + random.choice(["", "", "", ",", ".\n", "\t", "\r"]) for _ in range(random.randint(0, 30)))
        made.append((random.choice(["en", "de", "en", None]), text))
    return made + [("en", None), ("fr", ""), (None, None), ("en", "ab " * 3000), ("es", "uno dos")] + [("de", "Same line, again")] * 150


@pytest.mark.parametrize("top, first_bound", [(2000, 10_000), (12, 10_000), (12, 2_000), (3, 50_000)])
def test_lists_by_brute_force(spark, rows, top, first_bound, monkeypatch):
    monkeypatch.setattr(collocations, "TOP", top)
    monkeypatch.setattr(collocations, "FIRST_BOUND", first_bound)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
    found = collocations.find_collocations(df.repartition(4)).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, 100, top))


def test_no_rows(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_counts_phrases_at_the_rarest_words_first(spark, monkeypatch):
    """Phrases of common words are not counted where rarer ones fill the list."""
    monkeypatch.setattr(collocations, "TOP", 3)
    monkeypatch.setattr(collocations, "FIRST_OCCURRENCES", 1500)
    counted, count = [], collocations._counted

    def noted(texts, schema, work):
        rows = count(texts, schema, work)
        if schema.startswith("phrase"):
            counted.extend(row.phrase for row in rows.select("phrase").distinct().collect())
        return rows

    monkeypatch.setattr(collocations, "_counted", noted)
    random.seed(5)
    common = [" ".join(random.choices(["of", "the", "a", "to"], k=20)) for _ in range(500)]
    rare = [f"{x}1 {x}2" for x in "pqrst" for _ in range(110 + ord(x))]
    rows = [("en", text) for text in common + rare]
    found = collocations.find_collocations(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, 100, 3))
    assert "p1 p2" in counted and "of the" not in counted


@pytest.mark.parametrize("occurrences", [1, 5000, 20_000])
def test_lists_do_not_depend_on_what_is_counted_first(spark, rows, occurrences, monkeypatch):
    monkeypatch.setattr(collocations, "TOP", 12)
    monkeypatch.setattr(collocations, "FIRST_OCCURRENCES", occurrences)
    df = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.find_collocations(df).collect())) == sorted(brute_force(rows, 100, 12))
