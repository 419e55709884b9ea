"""Every stage of corpus preparation, and all in a row, on a small table with odd rows
and with columns named like the ones that the stages use. All texts are made up."""

import random
import re

import pytest

import corpus_pipeline
from carelake.llm.common import stored

WORDS = [a + b for a in "ri sto clo pa gre li un ta se oce mu fie".split() for b in "ver ne ud per en ght der ble ven an sic ld".split()]
CLASHING = ["_key", "_id", "_toxicity", "_copies", "_copy", "_maybe", "row", "gone", "key", "hash", "size", "share", "id", "copies"]


def rows():
    rng = random.Random(11)
    made = []
    for i in range(600):
        words = rng.choices(WORDS, k=rng.randint(10, 60))
        if i % 5 == 0:
            words.insert(rng.randrange(1, 9), rng.choice(["moron", "m0ron"]))
        made.append((i, " ".join(words), f"s{i % 3}"))
    clean = next(r for r in made if "ron" not in r[1])
    made += [(700 + i, clean[1], "s1") for i in range(50)] + [(800, clean[1] + " ", None), (801, None, "s0"), (802, "", "s0"),
                                                                (None, " ".join(WORDS[:30]), "s2"), (3, " ".join(WORDS[40:80]), "s2")]
    return made


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, *[f"{c}{i}" for c in CLASHING]) for i, r in enumerate(rows())],
                                 "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def kept(spark, folder, stage):
    """What a stage keeps of the documents, after checking that it changed no row."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.columns == docs.columns
    found = list(map(tuple, out.collect()))
    assert set(found) <= set(map(tuple, docs.collect()))
    return found


def test_toxicity_stage_keeps_clean_rows(spark, folder):
    found = {r[3] for r in kept(spark, folder, "toxicity")}
    assert found == {f"_key{i}" for i, (_, text, _) in enumerate(rows()) if not re.search("m[o0]ron", text or "")}


def test_exact_dedup_stage_keeps_one_row_of_each_text(spark, folder):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in kept(spark, folder, "exact_dedup")]
    assert sorted(texts) == sorted({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t, _ in rows()})


def test_near_dedup_stage_keeps_rows_that_share_an_id_with_a_copy(spark, folder):
    found = kept(spark, folder, "near_dedup")
    assert sum(r[0] == 3 for r in found) == 2 and sum(r[0] is None for r in found) == 1
    assert len(found) == len({r[1].strip() if r[1] else "" for r in found})
    assert not any(700 <= (r[0] or 0) < 801 for r in found)


def test_mixing_stage_takes_rows_at_most_twice(spark, folder):
    found = kept(spark, folder, "mixing")
    assert max(map(found.count, found)) == 2
    words = lambda table: sum(len((r[1] or "").split()) for r in table)
    assert words(found) == pytest.approx(1.5 * words(rows()), rel=0.01)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, folder, stage):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    assert dict(corpus_pipeline.STAGES)[stage](spark, none, folder).count() == 0


def test_pipeline_packs_what_all_stages_kept(spark, folder):
    packed = stored(corpus_pipeline.run(spark, folder), "packed")
    found = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert found and not any(i is not None and i < 600 and i % 5 == 0 for i in found) and not found & set(range(700, 801))
    longest = packed.groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "length").agg({"length": "max"}).first()[0]
    assert longest <= 1024
