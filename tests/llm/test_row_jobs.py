"""Jobs that treat each text by itself, against public libraries and plain Python."""

import json
import re
from collections import Counter

import pytest
import tiktoken
from tokenizers import Tokenizer

from custlens.llm import (byte_bpe, page_text, personal_data, quality_model, quality_rules,
                          token_counts)
from custlens.llm.vocabulary import BYTE_LEVEL_SPLIT, read_ranks, vocabulary_path

TEXTS = [
    None, "", " ", "  a", "a   b  ", "\n  x \n y\n ", "It's WE'RE we'll", "a" * 3000,
    "ΑΣ ΟΔΟΣ Σ", "İstanbul ǅ ﬁ é", "१२३ ½ Ⅷ 12", "😀😀 hi\n\n  there \t x", "x\x1c\x85 y",
    "<|endoftext|> hi<|startoftext|><|endoftext|>x", "漢字 가각 ͸ \U00010d50 \U00011de0",
    "aaa aaaa aaaaa bbbbbbb", "The same words. " * 30,
]


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, repeated rows, and columns named like the results."""
    rows = [(i, t, "x", -1) for i, t in enumerate(TEXTS)] + [(None, "hi", "x", 0)] * 2 + [(3, "z", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, spans string, n_tokens int")


def _texts(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_token_counts_equal_the_library(odd):
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    want = Counter()
    for (doc, text), n in _texts(odd).items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc, len((text or "").encode()), len(ids)] += n
    assert Counter(map(tuple, token_counts.count_tokens(odd).collect())) == want


def test_merges_apply_leftmost_first_in_runs_of_one_letter():
    with open(vocabulary_path("word_bpe_49k.json"), encoding="utf-8") as file:
        counter = token_counts.TokenCounter(json.load(file))
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    words = [letter * n for letter in "aeo0" for n in range(1, 40)]
    assert counter.count(words) == [len(library.encode(w, add_special_tokens=False).ids) for w in words]


def test_encoding_equals_the_library_and_decodes_to_the_text(odd):
    with open(vocabulary_path("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for (doc, text), n in _texts(odd).items():
        want[doc, tuple(library.encode_ordinary(text or "")), (text or "").encode()] += n
    got = Counter((r["doc_id"], tuple(r["ids"]), bytes(r["decoded"]))
                  for r in byte_bpe.encode_texts(odd).collect())
    assert got == want


# Personal data made up for the test.
PRIVATE = ("Mail a.b@c.example.org or x@y, call +1 (702) 555-0199, host 10.0.0.1 and 300.1.1.1, "
           "card 4111 1111 1111 1111 or 4111-1111-1111-1112, https://bob:pw1@h.example/x, "
           'token = "0123456789abcdef0123", IBAN: DE44 5001 0517 5407 3249 31, at 12 Elm Street.')


def _spans_by_pattern(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+",
              lambda s: 13 <= len(digits(s)) <= 19 and personal_data.passes_luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, check in rules
            for m in re.finditer(pattern, text) if check(m[0])]


def test_personal_data_matches_plain_patterns_and_adds_cued_kinds():
    import random

    random.seed(3)
    parts = ["4111 1111 1111 1111", "1.2.3.4", "+1 (702) 555-0199", "a@b.c", "@", ".", "+", "-", " ", "5", "é"]
    for text in [PRIVATE] + ["".join(random.choices(parts, k=random.randint(0, 9))) for _ in range(3000)]:
        found = [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS]
        assert found == _spans_by_pattern(text), text
    cued = {kind: PRIVATE[a:b] for kind, a, b in personal_data.find_spans(PRIVATE)
            if kind in personal_data.CUED_KINDS}
    assert cued == {"login": "bob:pw1", "secret": "0123456789abcdef0123",
                    "account": "DE44 5001 0517 5407 3249 31", "street": "12 Elm Street"}


def test_personal_data_job_keeps_every_row(odd):
    assert personal_data.find_personal_data(odd).count() == odd.count()


def test_quality_metrics_by_brute_force():
    for text in [t or "" for t in TEXTS] + ["x " * 40, "a b c d e f g h i " * 2, "é\n\né\n é"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality_rules.measure(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_thresholds_follow_the_source(spark):
    plain = " ".join(f"word{i}" for i in range(40))
    signs = " ".join(f"word{i}#" for i in range(40))
    rows = ([(i, plain, "en", "news") for i in range(300)] + [(900, signs, "en", "news"), (901, None, None, None)]
            + [(1000 + i, signs, "en", "code") for i in range(300)])
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    dropped = {r["doc_id"] for r in quality_rules.judge(df).where("not kept").collect()}
    assert dropped == {900, 901}
    assert quality_rules.keep_good(df).count() == 600


def test_quality_model_on_held_out_documents(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    model = quality_model.fit_on_table(documents, labels.where("doc_id % 4 != 0"))
    rows = quality_model.score_texts(documents, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum((r["score"] >= 0.3) == r["quality"] for r in rows) / len(rows) > 0.95


def test_quality_gradients_agree_with_differences():
    import numpy as np

    bags = [quality_model.passage_features(t) for t in ["a b c " * 90, "X!! Y!! " * 40, ""]]
    labels = np.array([1.0, 0.0, 1.0])
    every = np.concatenate(bags)
    model = quality_model.PassageAttention(every.mean(0), every.std(0) + 0.1)
    layout = quality_model._joined(bags)

    def loss():
        p = model.forward(*layout)["probability"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found = model.gradients(model.forward(*layout), *layout[1:], labels)
    for name, weights in model.weights.items():
        at = np.unravel_index(np.argmax(np.abs(found[name])), weights.shape)
        before = weights[at]
        weights[at] = before + 1e-5
        high = loss()
        weights[at] = before - 1e-5
        assert abs((high - loss()) / 2e-5 - found[name][at]) < 1e-6, name
        weights[at] = before


PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a>Home</a></ul></nav>"
        "<div class='ad'>Buy ten of these things now please</div>{}<footer>&copy; us</footer></body></html>")


def test_main_text_of_pages(spark):
    article = PAGE.format("<article><h1>A &amp; B</h1><p>One\n two<br>three<aside>x y</aside><p><b>four</article>")
    divided = PAGE.format("<div><h1>A</h1><p>One two three four</div><div class='comments'><p>me too</div>")
    rows = [(1, article, "x")] * 3 + [(2, divided, "x"), (3, None, "x"), (None, "", "x"), (4, "just words <", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    got = Counter(map(tuple, page_text.extract_texts(pages, ["page_id"]).collect()))
    assert got == Counter({(1, "A & B\nOne two three\nfour"): 3, (2, "A\nOne two three four"): 1,
                           (3, ""): 1, (None, ""): 1, (4, "just words <"): 1})


def test_cues_around_the_article_do_not_hide_it():
    weights = {"nav": -0.05, ".sidebar": -0.05, "form": -0.05}
    for around in ("<body class='has-sidebar'>{}</body>", "<form>{}</form>",
                   "<main><div class='sidebar'>{}</div></main>"):
        page = around.format("<nav>Home</nav><article><p>One two three four</article>"
                             "<div class='sidebar'><article>a card</article></div>")
        assert page_text.main_text(page, weights) == "One two three four"
