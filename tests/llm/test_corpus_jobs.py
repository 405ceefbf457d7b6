"""Jobs that compare texts across the corpus, against brute force on small corpora."""

import random
import re
from collections import Counter

import pytest

from custlens.llm import contamination, line_duplicates, near_duplicates, repeated_passages

SCHEMA = "doc_id bigint, text string, class_id string, line string"


def _corpus(seed=5):
    """Random texts with copies, edited copies, shared passages and odd rows."""
    random.seed(seed)
    words = [a + b for a in "kmprst" for b in ("ana", "elo", "iri", "opu", "uta", "ask")]

    def line(n):
        return " ".join(random.choices(words, k=n)).capitalize() + "."

    def edited(text, edits):
        parts = text.split(" ")
        for _ in range(edits):
            at = random.randrange(len(parts))
            parts[at:at + 1] = random.choice([[], ["new"], [parts[at], "new"]])
        return " ".join(parts)

    texts = ["\n".join(line(random.randint(1, 30)) for _ in range(random.randint(1, 8))) for _ in range(60)]
    texts += [edited(random.choice(texts[:20]), random.randint(0, 6)) for _ in range(80)]
    passage = line(60)
    texts += [f"{line(20)[:-1]} {passage} {line(20)}" for _ in range(5)]
    texts += ["", None, "a", "a", "...", "...", "a b\n\na b\n", "x " * 50]
    return [(i, t) for i, t in enumerate(texts)], passage


@pytest.fixture(scope="module")
def corpus(spark):
    rows, passage = _corpus()
    table = [(i, t, "x", "y") for i, t in rows] + [(None, "no id", None, None)] * 2
    return dict(rows), passage, spark.createDataFrame(table, SCHEMA).repartition(3)


def _words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_near_duplicate_classes_by_brute_force(corpus):
    texts, _, df = corpus
    bags = {}
    for i, text in texts.items():
        if words := _words(text):
            size = min(5, len(words))
            bags[i] = Counter(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    name = {i: i for i in texts}
    for a in bags:
        for b in bags:
            common = sum((bags[a] & bags[b]).values())
            if a < b and common >= 0.8 * (bags[a].total() + bags[b].total() - common):
                low, high = sorted((name[a], name[b]))
                name = {i: low if n == high else n for i, n in name.items()}
    found = near_duplicates.find_near_duplicates(df).collect()
    assert {r["doc_id"]: r["class_id"] for r in found if r["doc_id"] is not None} == name
    assert len(found) == df.count()
    kept = near_duplicates.keep_one_of_each_class(df)
    assert kept.columns == df.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([*set(name.values()), None])


def test_pairs_inside_a_family_on_one_template(spark):
    random.seed(7)
    template = [f"word{i}" for i in range(1000)]
    texts = []
    for pair in range(80):
        # Fifteen edits each, five of them shared: 0.82 alike, and about 0.74 like all others.
        places = random.sample(range(5, 995, 6), 25)
        for mine in (places[:15], places[:5] + places[15:]):
            words = list(template)
            for place in mine:
                words[place] = f"pair{pair}at{place}"
            texts.append((len(texts), " ".join(words)))
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == {i: i - i % 2 for i, _ in texts}


def test_links_through_documents_without_an_id(spark):
    words = [f"word{i}" for i in range(100)]
    chain = [" ".join(words[shift:shift + 80]) for shift in (0, 6, 12, 18)]
    rows = [(1, chain[0]), (None, chain[1]), (None, chain[2]), (2, chain[3])]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect() if r["doc_id"]} == {1: 1, 2: 1}


def test_signatures_estimate_weighted_similarity():
    import numpy as np

    random.seed(1)
    shingles = np.array([random.getrandbits(64) for _ in range(300)], dtype=np.uint64)
    a = np.array([random.randint(1, 9) for _ in shingles])
    b = np.array([random.randint(1, 9) for _ in shingles])
    agree = []
    for shift in range(40):
        seeds = shingles + np.uint64(shift * 7919)
        rows = near_duplicates.signatures([seeds, seeds], [a, b])
        agree.append((rows[0] == rows[1]).mean())
    assert abs(np.mean(agree) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def _within_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_duplicate_lines_by_brute_force(corpus):
    texts, _, df = corpus
    seen, want = [], set()
    for i in sorted(texts):
        for number, line in enumerate((texts[i] or "").split("\n")):
            words = line.lower().split()
            if not words:
                continue
            if any(words == other or max(len(words), len(other)) >= 8 and _within_one(words, other)
                   for other in seen):
                want.add((i, number))
            seen.append(words)
    found = line_duplicates.find_duplicate_lines(df).collect()
    assert {(r["doc_id"], r["line"]) for r in found} == want
    cleaned = line_duplicates.remove_duplicate_lines(df)
    assert cleaned.columns == df.columns and cleaned.count() == df.count()
    for row in cleaned.where("doc_id is not null").collect():
        text = texts[row["doc_id"]]
        lines = None if text is None else "\n".join(
            x for n, x in enumerate(text.split("\n")) if (row["doc_id"], n) not in want)
        assert row["text"] == lines


def test_pasted_passages_are_found_at_their_offsets(corpus):
    texts, passage, df = corpus
    holders = sorted(i for i, t in texts.items() if t and passage in t)
    found = repeated_passages.find_repeats(df).collect()
    spans = {(r["doc_id"], texts[r["doc_id"]][r["start"]:r["end"]]) for r in found}
    assert {(i, passage.rstrip(".")) for i in holders[1:]} <= spans
    assert holders[0] not in {r["doc_id"] for r in found}


def test_benchmark_questions_with_other_values(spark):
    asked = ("Anna has 12 apples and gives 5 of them to Tom before she walks 3 km home "
             "and Anna then counts what is left")
    benchmark = spark.createDataFrame([(1, asked), (2, "short one"), (3, None)], "item_id int, text string")
    varied = asked.replace("Anna", "Maria").replace("12", "30").replace("Tom", "Ben").replace("km", "miles")
    texts = {1: f"so then {asked} and more", 2: varied, 3: varied.replace("Maria then", "Paula then"),
             4: "nothing of the kind is in here at all, only other words that go on for long", 5: None, 6: ""}
    df = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()] + [(1, texts[1], 0.1), (None, asked, 0.2)],
                               "doc_id int, text string, share double")
    found = contamination.find_contaminated(df, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 1), (None, 1)}
    assert len(found) == 3


def test_benchmark_questions_in_another_case(spark):
    asked = ("Anna and Tom Miller drive from Paris to Rome with Ben and then Carla Jones takes the "
             "train home to Vienna while Tom waits in Rome for Ben")
    benchmark = spark.createDataFrame([(1, asked)], "item_id int, text string")
    df = spark.createDataFrame([(1, asked.upper()), (2, asked.lower()), (3, asked)], "doc_id int, text string")
    found = contamination.find_contaminated(df, benchmark).collect()
    assert {(r["doc_id"], r["share"]) for r in found} == {(1, 1.0), (2, 1.0), (3, 1.0)}


def test_benchmark_questions_with_equal_or_misspelt_values(spark):
    asked = ("Anna has 3 apples and buys 5 more at the shop near her old school before lunch and then Anna "
             "walks to the park where she shares them with some friends until it is late and Anna goes home")
    benchmark = spark.createDataFrame([(1, asked)], "item_id int, text string")
    equal = asked.replace("3", "4").replace("5", "4").replace("Anna", "Maria")
    # A misspelling made up for the test.
    misspelt = "Marai".join(equal.rsplit("Maria", 1))
    df = spark.createDataFrame([(1, equal), (2, misspelt)], "doc_id int, text string")
    found = {r["doc_id"]: r["share"] for r in contamination.find_contaminated(df, benchmark).collect()}
    assert found[1] == 1.0 and 0.5 <= found[2] < 1.0


def test_documents_without_an_id_are_cleaned_apart(spark):
    asked = "which of the two rivers is the longer one and through how many countries does it flow"
    benchmark = spark.createDataFrame([(1, asked)], "item_id int, text string")
    texts = ["shared line\nown words", "other words\nshared line", "shared line", asked, None, ""]
    df = spark.createDataFrame([(None, t, 0.5) for t in texts], "doc_id int, text string, share double")
    kept = contamination.keep_clean(df, benchmark)
    assert kept.columns == df.columns
    assert Counter(r["text"] for r in kept.collect()) == Counter(t for t in texts if t != asked)
    lines = line_duplicates.remove_duplicate_lines(df.where("text is not null and text != ''")).collect()
    left = [line for r in lines for line in r["text"].split("\n") if line]
    assert sorted(left) == sorted(["own words", "other words", "shared line", asked])


@pytest.mark.parametrize("find", [
    near_duplicates.find_near_duplicates, line_duplicates.find_duplicate_lines,
    line_duplicates.remove_duplicate_lines, near_duplicates.keep_one_of_each_class,
    repeated_passages.find_repeats])
def test_empty_tables(spark, find):
    assert find(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.run(spark, small).count() == before


def test_near_duplicates_link_where_many_unlike_texts_share_every_shingle(spark):
    """Every shingle is in dozens of texts, but each text is like one other alone."""
    random.seed(3)
    sets = []
    for _ in range(100):
        both = random.sample(range(60), 20)
        sets += [both[:19], both[1:]]
    names = [bytes([i]) for i in range(len(sets))]
    shingled = spark.createDataFrame(list(zip(names, sets)), "content binary, shingles array<bigint>")
    texts = spark.createDataFrame([(n, True, n) for n in names], "content binary, stray boolean, component binary")
    found = near_duplicates.remaining_links(shingled, texts).collect()
    assert {frozenset((r.a[0], r.b[0])) for r in found} == {frozenset((i, i + 1)) for i in range(0, 200, 2)}


def test_few_texts_of_a_large_unlike_family_are_compared(spark):
    """Three quarters of every text are common to all; each is like one other alone."""
    random.seed(4)
    common, sets = list(range(300)), []
    for pair in range(150):
        own = range(1000 * (pair + 1), 1000 * (pair + 1) + 100)
        sets += [common + list(own), common + list(own[:90]) + [-2 * pair - 1]]
    names = [i.to_bytes(2) for i in range(len(sets))]
    shingled = spark.createDataFrame(list(zip(names, sets)), "content binary, shingles array<bigint>")
    texts = spark.createDataFrame([(n, True, n) for n in names], "content binary, stray boolean, component binary")
    pairs = near_duplicates.open_pairs(near_duplicates.prefix_entries(shingled, texts)).collect()
    assert {(int.from_bytes(r.a), int.from_bytes(r.b)) for r in pairs} == {(i, i + 1) for i in range(0, 300, 2)}
