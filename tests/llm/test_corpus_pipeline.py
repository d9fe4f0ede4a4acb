"""The whole pipeline on a small table of invented documents, and the steps that decide row by row."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lares.llm import mixing, rows, secrets, simhash
from lares.llm.tokens import encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents made up for the test: copies, a made-up secret, hostile ones by an invented word, null and blank texts."""
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcdefghijk", k=rng.randint(3, 8)))
    texts = [" ".join(word() for _ in range(rng.randint(30, 200))) for _ in range(120)]
    texts = [f"{t} vilescum vilescum" if k % 6 == 0 else t for k, t in enumerate(texts)]
    texts += [texts[1]] * 5 + [texts[2] + " password=Qx7-mjkwl8Zz", None, ""]
    docs = [(k, t, "en", "ab"[k % 3 == 0], len(t or "")) for k, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 6 == 0)) for k in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs


def test_the_pipeline_packs_what_its_stages_keep(spark, tables):
    folder, docs = tables
    docs_in = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs_in
    for name, step in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r for r in kept.collect()}
        kept = corpus_pipeline.stage(step(spark, kept, folder), "test")
        after = {r.doc_id: r for r in kept.collect()}
        assert kept.columns == docs_in.columns and kept.count() == len(after)
        if name == "toxicity":
            gone = before.keys() - after.keys()
            assert gone and all("vilescum" in before[k].text for k in gone)
        elif name == "near duplicates":
            groups = simhash.near_duplicates(spark.createDataFrame(list(before.values()), SCHEMA)).collect()
            assert after == {r.component_id: before[r.component_id] for r in groups}
        elif name == "secrets":
            assert after.keys() == before.keys() and not any("Qx7-mjkwl8Zz" in (r.text or "") for r in after.values())
        else:
            assert after == before
    packed = corpus_pipeline.run(spark, folder).collect()
    encode = encoder(tokenizer_file(corpus_pipeline.PACKING_VOCABULARY)).encode
    lengths = {k: len(encode([r.text])[0]) // 4 + 1 for k, r in after.items()}
    found = Counter()
    for r in packed:
        found[r.doc_id] += r.length
    assert found == lengths


def test_numbers_come_to_their_rows(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    even = rows.with_places(docs, "doc_id").where("doc_id % 2 = 0").withColumn("n_chars", F.col("doc_id") * 3)
    found = rows.attach(docs, even, "n_chars").collect()
    assert {r.doc_id: (r.n_chars, r.text) for r in found} == {k: (k * 3, t) for k, t, *_ in tables[1] if k % 2 == 0}
    assert rows.attach(docs, even.limit(0), "n_chars").count() == 0


def test_one_row_of_each_group_stays(spark):
    data = [(3, "a b c d e"), (2, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (None, "x"), (7, "p q r s t u")]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    kept = Counter(map(tuple, simhash.keep_one(docs).collect()))
    assert kept == Counter([(2, "a b c d e"), (None, "a b c d e"), (None, "x"), (7, "p q r s t u")])
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_secrets_go_from_rows_without_an_id(spark):
    """The password is made up for the test."""
    data = [(None, "password=hunter22x"), (1, "password=hunter22x"), (1, "hunter22x alone"), (2, None)]
    found = secrets.mask_secrets(spark.createDataFrame(data, "doc_id long, text string")).collect()
    text = f"password={secrets.MASK}"
    assert Counter(map(tuple, found)) == Counter([(None, text), (1, text), (1, "hunter22x alone"), (2, None)])


def test_a_mix_takes_columns_of_any_name(spark):
    names = ["share", "first", "last", "period", "begin", "slots", "block", "slot", "position"]
    docs = spark.range(50).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"), *[F.lit("x").alias(n) for n in names])
    found = mixing.mix_sources(docs, block_rows=2).collect()
    assert len({r.position for r in found}) == 50 and all(r.share == r.slots == "x" for r in found)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
