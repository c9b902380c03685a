"""The corpus pipeline on small made-up documents: what goes, what stays, odd rows and columns."""

import os
import random

import pytest

import corpus_pipeline
from vitalspark.llm import byte_pairs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans int, `n.words` string"
# Made-up secret.
SECRET = "password = Zx9kQ2mLp7Wv"


def sentence(rnd, n):
    return " ".join(f"word{rnd.randrange(5000)}" for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables of made-up rows and returns their folder."""

    def write(docs, benchmark=(), labels=()):
        tables = {
            "documents": (docs, SCHEMA),
            "benchmark": (list(benchmark), "item_id string, text string"),
            "labels": (list(labels), "doc_id long, quality long, toxic long"),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def documents(texts):
    return [(i, t, "en", "site", len(t or ""), f"own{i}", i, None) for i, t in enumerate(texts)]


def stage(spark, name, folder, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    return dict(corpus_pipeline.STAGES)[name](spark, docs, folder)


def test_stages_decide_and_keep_all_columns(spark, folder):
    rnd = random.Random(3)
    clean, passage = [sentence(rnd, 120) for _ in range(4)], sentence(rnd, 40)
    texts = [*clean, clean[0] + " end", clean[1], f"{sentence(rnd, 60)} {passage}", f"{clean[2][:300]} {SECRET} {sentence(rnd, 60)}", None, ""]
    rows = documents(texts)
    where = folder([*rows, rows[3]], benchmark=[("q1", passage), (None, None)])
    columns = [c.split()[0].strip('`') for c in SCHEMA.split(", ")]

    once = stage(spark, "near duplicates", where)
    assert once.columns == columns
    assert sorted(r.doc_id for r in once.collect()) == [0, 1, 2, 3, 6, 7, 8]

    apart = stage(spark, "decontamination", where)
    assert apart.columns == columns
    assert {r.doc_id for r in apart.collect()} == set(range(10)) - {6}
    assert {(r.doc_id, r.kept, r.spans) for r in apart.collect()} == {(i, f"own{i}", i) for i in range(10) if i != 6}

    safe = {r.doc_id: r for r in stage(spark, "secrets", where).collect()}
    assert safe[7].text == texts[7].replace(SECRET, "[secret]") and safe[7].n_chars == len(safe[7].text)
    assert all((safe[i].text, safe[i].kept, safe[i].spans) == (texts[i], f"own{i}", i) for i in safe if i != 7)


def test_documents_without_an_id_stay(spark, folder):
    rows = documents(["one two", "one two", "three four"])
    where = folder([*rows, (None, *rows[2][1:]), (None, None, *rows[0][2:])])
    once = stage(spark, "near duplicates", where).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in once) == [("0", "one two"), ("2", "three four"), ("None", "None"), ("None", "three four")]


def test_quality_stage_drops_what_labels_call_junk(spark, folder):
    rnd = random.Random(5)
    # Made-up junk: a few words over and over.
    texts = [sentence(rnd, 80) if i % 2 else " ".join(["buy", "now", "###", "cheap"] * rnd.randint(5, 30)) for i in range(400)]
    where = folder(documents(texts), labels=[(i, i % 2, 0) for i in range(200)])
    kept = stage(spark, "quality", where)
    assert kept.columns == [c.split()[0].strip('`') for c in SCHEMA.split(", ")]
    ids = {r.doc_id for r in kept.collect()}
    assert len([i for i in range(200, 400) if (i in ids) == (i % 2 == 1)]) >= 190


@pytest.mark.parametrize("texts", [[], [None], ["", None, "a", "a", " \n", "\U0001f600" * 3, "x" * 300_000, "x y " * 50_000]])
def test_pipeline_runs_on_odd_documents(spark, folder, texts):
    where = folder(documents(texts))
    got = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, where).collect()}
    vocabulary = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    read = {i: b"".join(vocabulary[t] for t in ids).decode() for i, ids in got.items()}
    assert all(read[i] == (texts[i] or "") for i in read)
    words = [" ".join((t or "").split()) for t in texts]
    assert sorted(read) == sorted({w: i for i, w in reversed(list(enumerate(words)))}.values())
