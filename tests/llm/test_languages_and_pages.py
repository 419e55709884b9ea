"""Languages with few documents, letters beyond plain ones, and pages that omit tags.
All texts are made up."""

import math
import random
from collections import Counter

import pytest

from carelake.llm import language, neighbours, pages

PARTS = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "er", "lich"], "cc": ["tion", "eau", "ois", "qu"], "rare": ["zx", "vyk", "ghr", "wj"]}


@pytest.fixture(scope="module")
def training():
    """Three languages with a thousand documents each, and one with six."""
    rng = random.Random(1)
    return [(text(rng, lang), lang) for lang in PARTS for _ in range(6 if lang == "rare" else 1_000)]


@pytest.fixture(scope="module")
def model(spark, training):
    return language.train(spark.createDataFrame(training, "text string, lang string"), 300)


def text(rng, lang):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(12))


def test_a_language_with_six_documents_is_recognised(spark, model):
    rng = random.Random(2)
    asked = [(text(rng, lang), lang) for lang in PARTS for _ in range(50)]
    found = language.predict(spark.createDataFrame(asked, "text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang for r in found)


def by_hand(training, asked):
    """The chances of each language for each text, in plain Python."""
    langs = sorted({lang for _, lang in training})
    counts = {lang: Counter() for lang in langs}
    for words, lang in training:
        for w in words.split():
            counts[lang][0, w] += 1
            counts[lang].update((n, g) for n in range(1, 5) for g in grams(w, n))
    total = {(lang, n): sum(c for (k, _), c in counts[lang].items() if k == n) for lang in langs for n in range(5)}

    def score(part):
        everywhere = (sum(counts[lang][part] for lang in langs) + 0.5) / (sum(total[lang, part[0]] for lang in langs) + 1)
        return [math.log((counts[lang][part] + 100 * everywhere) / (total[lang, part[0]] + 100)) for lang in langs]

    known = set().union(*counts.values())
    out = []
    for words in asked:
        sums = [0.0] * len(langs)
        for w in words.split():
            choices = [[(0, w)], *([(n, g) for g in grams(w, n)] for n in (4, 3, 2, 1))]
            found = next((f for c in choices if (f := [p for p in c if p in known])), [])
            sums = [s + sum(score(p)[i] for p in found) / max(1, len(found)) for i, s in enumerate(sums)]
        chances = [math.exp(s - max(sums)) for s in sums]
        out.append((langs[chances.index(1.0)], 1 / sum(chances)))
    return out


def grams(word, n):
    padded = f"<{word}>"
    return [g for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) not in "<>"]


@pytest.mark.parametrize("held, sent", [(0, language.SENT), (50, 0), (100_000, language.SENT)])
def test_every_count_is_used_however_few_words_tasks_hold(spark, training, monkeypatch, held, sent):
    monkeypatch.setattr(language, "SENT", sent)
    asked = ["kaer", "ka xyz", "q", "vyk tomi tomi schung", "eauois ghr zz", "ñ", "mi", "ungka lichqu zx"]
    model = language.train(spark.createDataFrame(training, "text string, lang string"), held)
    rows = spark.createDataFrame(list(enumerate(asked)), "id int, text string")
    found = [(r.lang_pred, r.score) for r in language.predict(rows, model).orderBy("id").collect()]
    for got, wanted in zip(found, by_hand(training, asked), strict=True):
        assert got == (wanted[0], pytest.approx(wanted[1]))


def test_texts_without_letters(spark, model):
    asked = ["½ ²", "Ⅷ", "12 !?", "", None, "_", "́"]
    found = language.predict(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}


def test_marks_belong_to_their_letters():
    assert language.words_of("हिन्दी में été x²") == ["हिन्दी", "में", "été", "x"]


@pytest.mark.parametrize("html", [
    "<head><title>T</title><p>First.<p>Second.", "<title>T</title><p>First.</p>Second.",
    "<html><head><meta charset=utf-8><script>x</script><article><p>First.<div>Second.</div></article>",
    "<head><template><p>No.</p></template></head><body>First.<p>Second."])
def test_tags_that_pages_may_omit(html):
    assert [b.text for b in pages.blocks(html)] == ["First.", "Second."]
