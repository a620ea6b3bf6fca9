"""All stages of the corpus pipeline, one after the other, on ordinary and odd documents."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.conftest import invented
from zipscope.llm.tables import new_folder, stored

#: Made-up text that a poor page could hold.
JUNK = "click here >>> $$$ BUY now!!! "
ITEM = "which of these seven old rivers flows north past the three grey towers before it meets the sea"


def folder_of(spark, scratch, documents):
    """A folder with documents, labels that tell junk apart, and one benchmark item."""
    schema = "doc_id long, text string, lang string, source string, n_chars int, kept string, label int"
    rows = [(k, t, "en", f"s{k % 3}", None if t is None else len(t), "x", 1) for k, t in documents]
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, int(JUNK[:10] not in (t or JUNK)), 0) for k, t in documents if k % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("river", ITEM)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def stages(spark, folder):
    """Each stage's name and rows, with the next one reading what the last one wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), f"test-{name}")
        if name != "packing":
            assert docs.schema == columns, name
        yield name, {r["doc_id"]: r for r in docs.collect()} if name != "packing" else docs.collect()


def test_every_stage_takes_effect_on_what_the_last_one_kept(spark, scratch, tokenizer):
    rng = random.Random(31)
    texts = {k: invented(rng, rng.randint(80, 300)) for k in range(200)}
    texts |= {k: JUNK * rng.randint(10, 30) for k in range(200, 300)}
    copied = {1000: texts[0], 1001: texts[0], 1002: texts[2].replace(" ", " ok ", 1)}
    passage = {1100: f"{ITEM} {invented(rng, 20)}"}
    # Made-up contact data.
    private = {1200: f"write to joe.b@mail.example.com {texts[4][::-1]}"}
    long = {1300: invented(rng, 12_000)}
    odd = {1400: None, 1401: "", 1402: " \n "}
    everything = texts | copied | passage | private | long | odd
    found = dict(stages(spark, folder_of(spark, scratch, list(everything.items()))))
    assert list(found) == ["quality", "near_duplicates", "benchmark", "personal_data", "packing"]
    good = found["quality"]
    assert sum(k in good for k in range(200, 300)) <= 5 and sum(k in good for k in range(200)) >= 195
    single = found["near_duplicates"]
    assert set(single) <= set(good) and sum(k in single for k in (0, 1000, 1001)) == 1 and sum(k in single for k in (2, 1002)) == 1
    clean = found["benchmark"]
    assert set(single) - set(clean) == {1100} & set(single)
    redacted = found["personal_data"]
    assert set(redacted) == set(clean)
    assert 1200 not in redacted or ("<email>" in redacted[1200]["text"] and redacted[1200]["n_chars"] == len(redacted[1200]["text"]))
    pieces = found["packing"]
    assert {r["doc_id"] for r in pieces} == set(redacted) and max(r["offset"] + r["length"] for r in pieces) <= 4096
    assert sum(r["doc_id"] == 1300 for r in pieces) > 1


def test_a_table_without_documents_passes_all_stages(spark, scratch, tokenizer):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("river", ITEM)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert [len(rows) for _, rows in stages(spark, scratch)] == [0] * 5


@pytest.mark.parametrize("text", [None, "", "one line of text"])
def test_of_equal_documents_one_stays_unless_they_have_no_words(spark, scratch, tokenizer, text):
    found = dict(stages(spark, folder_of(spark, scratch, [(k, text) for k in range(6)])))
    assert len(found["near_duplicates"]) == min(1 if text else 6, len(found["quality"]))
    assert len(found["packing"]) == len(found["near_duplicates"])


def test_a_run_leaves_only_the_tables_of_its_stages(spark, scratch, tokenizer):
    rng = random.Random(8)
    folder = folder_of(spark, scratch, [(k, invented(rng, 90)) for k in range(30)])
    tables = Path(new_folder(spark, "any")).parent
    before = set(tables.iterdir()) if tables.exists() else set()
    packed = corpus_pipeline.run(spark, folder)
    left = sorted(f.name.rsplit("-", 1)[0] for f in set(tables.iterdir()) - before)
    assert left == sorted(f"stage-{name}" for name, _ in corpus_pipeline.STAGES)
    assert packed.select("doc_id").distinct().count() > 20
