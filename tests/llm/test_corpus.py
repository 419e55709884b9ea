"""Corpus operators against brute force, exact round trips and held-out accuracy,
on small tables built here. All secrets, personal data and insults are made up."""

import os
import random
import re
import string

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from carelake.llm import exact_dedup, language, mixing, neighbours, packing, pages, pii, secrets, simhash, toxicity
from carelake.llm.common import stored
from carelake.session import work_dir

WORDS = "river stone cloud paper green light under table seven ocean music field".split()


def texts():
    rng = random.Random(1)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)]
    long = " ".join(rng.choices(WORDS, k=30_000))
    odd = [None, "", " ", "\n\t", "a  b", "a \n b", "a\n  b ", "naïve 😀 text", "x" * 5_000, long, long + " end",
           "token = 'abcdefgh1' \U0001F600 secret: short", "token: api_key: abcdefghij", "AKIA" + "Z" * 16,
           "f" * 40, "call +1 (504) 555-2652 or mail a@b.c@d.e, a@b.c_d@e.f", "1.2.3.4.5.6.7.8 and 300.1.1.1",
           "card 4111 1111 1111 1111 and 4111 1111 1111 1112", "<|endoftext|> inside"]
    return [*made, *made[:5], made[0] + " ", *odd]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(texts())]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, source string, kept string"), "docs")


def test_secrets_equal_plain_matching_and_are_scanned_once(spark, docs):
    ledger = work_dir(spark, "ledger")
    found = {r.doc_id: {(s.kind, s.start, s.end) for s in r.spans} for r in secrets.scan_versions(docs, ledger).collect()}
    rules = [(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             (r"AKIA[A-Z0-9]+", 0, 16), (r"[0-9a-f]+", 0, 32)]
    for i, t in enumerate(texts()):
        assert found[i] == {(k, m.start(), m.end()) for k, (p, g, n) in enumerate(rules)
                            for m in re.finditer(p, t or "") if len(m[g]) >= n}, t
    size = spark.read.parquet(ledger).count()
    assert size == 3 * len({t or "" for t in texts()})
    secrets.scan_versions(docs, ledger)
    assert spark.read.parquet(ledger).count() == size


def test_personal_data_of_certain_kinds_equals_plain_matching(docs):
    def luhn(m):
        d = [int(c) for c in m if c.isdigit()][::-1]
        return 13 <= len(d) <= 19 and sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(d)) % 10 == 0
    plain = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", luhn),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(map(str.isdigit, m)) <= 15)]
    for r in pii.find_personal_data(docs).collect():
        t = texts()[r.doc_id] or ""
        assert {(s.kind, s.start, s.end) for s in r.spans if s.kind < 4} == {
            (k, m.start(), m.end()) for k, (p, ok) in enumerate(plain) for m in re.finditer(p, t) if ok(m[0])}, t


def test_counts_are_those_of_the_listed_spans(spark):
    # Made-up text: two secrets and two addresses come before spans of other kinds.
    text = f"token: abcdefgh1 secret: abcdefgh2 AKIA{'Z' * 16} {'f' * 40} a@b.org c@d.org 10.0.0.1 +1 504 555 2652"
    folder = work_dir(spark, "counts")
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    for job, counts in ((secrets.document_secrets, {"assign": 2, "access": 1, "hex": 1}),
                        (pii.document_personal_data, {"email": 2, "ip": 1, "card": 0, "phone": 1})):
        for r in job(spark, folder).collect():
            assert {k: r[f"n_{k}"] for k in counts} == (counts if r.doc_id == 1 else dict.fromkeys(counts, 0))


def test_exact_copies(docs):
    groups = {}
    for i, t in enumerate(texts()):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (g[0], len(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.copy_groups(docs).collect()} == want
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(g[0] for g in groups.values())


def test_golay_decoding_finds_words_two_bits_apart():
    tables, rng = simhash._golay(), np.random.default_rng(0)
    a = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    for flips in range(3):
        b = a.copy()
        for _ in range(flips):
            b ^= np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)
        keys = [set(zip(*map(np.ndarray.tolist, simhash.golay_keys(x, tables)))) for x in (a, b)]
        assert {at for at, _ in keys[0] & keys[1]} == set(range(500))


def test_simhash_groups_equal_all_pairs(docs):
    def fingerprint(t):
        w = (t or "").encode().lower().split()
        s = [b" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        h = [xxhash.xxh64_intdigest(x, 42) for x in s]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    prints = [fingerprint(t) for t in texts()]
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == dict(enumerate(root))


def test_packing_restores_ids_and_fills_sequences(docs):
    folder = os.environ["TOKENIZER_DIR"]
    slow, by_doc, by_sequence = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), {}, {}
    for r in packing.pack_documents(docs, packing.default_ranks()).collect():
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(texts()):
        ids, at = np.array([*slow.encode(t or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r.piece):
            assert (r.start, bytes(r.ids)) == (at, ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(n for p in by_sequence.values() for _, n in p)
    assert len(by_sequence) <= -(-total // 1024) + 1


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 50)), rng.choice(["a", "b", "b", "b", None])) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert sorted(found) == sorted(mixing.mix(docs).collect())
    taken = {}
    for r in found:
        assert r.copies in (0, 1, 2)
        taken[r.target] = taken.get(r.target, 0) + r.size * r.copies
    assert all(abs(t - due) <= 60 for due, t in taken.items())
    assert mixing.targets([10, 100, 100], [3, 1, 2], 315) == pytest.approx([20, 295 / 3, 590 / 3])


def test_neighbours_agree_with_all_products(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((600, 8)).round(1)
    x[:200] = x[0]  # ties
    rows = [*((i, v.tolist()) for i, v in enumerate(x)), (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(docs, docs.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for q, ids in found.items():
        scores = (x * x[q]).sum(axis=1)
        hits += len(set(ids) & set([i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]))
    assert hits >= 0.9 * 10 * len(found)


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"]}
    rows = [(i, " ".join("".join(rng.choices(parts[g], k=3)) for _ in range(12)), g) for i in range(200) for g in parts]
    model = language.train(spark.createDataFrame(rows[:200], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([*rows[200:], (900, None, "und"), (901, "12 !?", "und")], "doc_id long, text string, lang string")
    found = language.predict(asked, model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)


def test_disguised_insults_are_restored_and_scored(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = rng.choices(WORDS, k=30)
        if i % 4 == 0:
            for w in ("idiot", "moron"):
                words.insert(rng.randrange(30), w)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("text"), docs)
    asked = [("river 1d10t stone m0r0n", 1), ("i d i o t cloud m.o.r.o.n", 1), ("iddiiioot moooron", 1), ("river stone", 0), (None, 0), ("", 0),
             ("river i d i o t. m o r o n, cloud", 1), ("(i d i o t) sea 'm o r o n'", 1), ("river iddiott morron", 1),
             ("river !diot (moronn)", 1), ("(!d!ot!) m0r0n! stone", 1), ("green! (river) a b c d, 1 + 1", 0)]
    found = toxicity.with_toxicity(spark.createDataFrame(asked, "text string, toxic int"), model).collect()
    assert [int(r.score >= 0.7) for r in found] == [r.toxic for r in found]


def insulting(rng, i, insults, words=WORDS):
    """A made-up text of 30 words and its label; every fourth holds the insults."""
    text = rng.choices(words, k=30)
    for w in insults if i % 4 == 0 else ():
        text.insert(rng.randrange(1, 30), w)
    return " ".join(text), int(i % 4 == 0)


def test_copies_of_a_toxic_text_do_not_hide_its_insult(spark):
    rng = random.Random(6)
    rows = [insulting(rng, i, ["moron"]) for i in range(400)]
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows, *rows[:1] * 300])],
                                     "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    assert "moron" in model.words and not model.words.keys() & set(WORDS)


def test_words_of_a_repeated_toxic_passage_do_not_crowd_out_an_insult(spark):
    rng = random.Random(7)
    passage = " ".join(f"{a}{w}{b}{c}" for a in "bdk" for w in WORDS for b in "aiou" for c in string.ascii_lowercase)
    rows = [*(insulting(rng, i, ["moron"]) for i in range(400)),
            *((f"river {passage} stone {rng.choice(WORDS)} {i}", 1) for i in range(120))]
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    assert toxicity.train(labelled, labelled).words.keys() == {"moron"}


def test_letter_model_counts_long_words(spark):
    found = toxicity.language_model(spark.createDataFrame([("ab" * 30,), ("ab",)], "text string"))
    assert found == {"  a": 2, " ab": 2, "aba": 29, "bab": 29, "ab ": 2}


def test_page_text(spark):
    body = "".join(f"<p>{' '.join(WORDS)} {i}. More &amp; more\n text.</p>" for i in range(4))
    page = (f"<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            f"<article><h1>Head line</h1>{body}</article><footer>&copy; someone</footer></body></html>")
    rows = spark.createDataFrame([*((i, page) for i in range(40)), (90, None), (91, ""), (92, "<nav>Home</nav>")], "page_id long, html string")
    found = {r.page_id: r.text for r in pages.main_text(rows, pages.train(rows)).collect()}
    want = "\n".join(["Head line", *(f"{' '.join(WORDS)} {i}. More & more text." for i in range(4))])
    assert found[0] == want and found[90] == found[91] == found[92] == ""


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert secrets.scan_versions(none, work_dir(spark, "ledger")).count() == 0
    assert pii.find_personal_data(none).count() == 0
    assert exact_dedup.copy_groups(none).count() == exact_dedup.drop_copies(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, packing.default_ranks()).count() == 0
    assert mixing.mix(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0
    assert language.predict(none, language.train(none.selectExpr("text", "source AS lang"))).count() == 0
    assert toxicity.with_toxicity(none, toxicity.train(none, none.selectExpr("*", "1 AS toxic"))).count() == 0
    html = spark.createDataFrame([], "page_id long, html string")
    assert pages.main_text(html, pages.train(html)).count() == 0
