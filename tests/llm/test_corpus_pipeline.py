"""The whole corpus pipeline, and domains and languages that are easily lost, on texts made up for the tests."""

from __future__ import annotations

import random
import threading

import corpus_pipeline
from rosterkit.llm import languages, mixing
from rosterkit.llm.tables import documents, save


def test_stages_keep_good_documents_and_all_their_columns(spark, tmp_path):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(500)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n)) + "."
    good = {k: text(draw.randint(30, 200)) for k in range(300)}
    poor = {k: text(60).upper().replace(" ", "!! ") for k in range(300, 420)}
    item = text(40)
    good |= {500: good[1], 501: good[2] + " end", 502: f"{text(30)} {item} {text(30)}"}
    # Columns named like those that the stages work with.
    names = ["source", "score", "n_tokens", "posterior", "rate", "copies", "row", "first", "doc"]
    rows = [(k, t, *(f"{n}{k}" for n in names)) for k, t in {**good, **poor}.items()]
    rows += [(600, None, *[None] * len(names)), (601, "", *[""] * len(names))]
    schema = "doc_id long, text string, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 300), 0) for k in [*range(0, 300, 2), *range(300, 420, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = documents(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, str(tmp_path)), name.replace(" ", "_"))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
    kept = {r["doc_id"]: tuple(r) for r in docs.collect()}
    given = {r[0]: r for r in rows}
    assert all(row == given[k] for k, row in kept.items())
    assert len({1, 500} & {*kept}) == len({2, 501} & {*kept}) == 1 and 502 not in kept
    assert len({*range(300)} & {*kept}) > 290 and len({*range(300, 420)} & {*kept}) < 20
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in placed} == {*kept}
    report = corpus_pipeline.source_tokens(spark, str(tmp_path)).collect()
    assert {r["source"] for r in report if r["step"] == 0} == {r[2] for r in rows}
    assert {r["source"] for r in report if r["step"] == len(corpus_pipeline.STAGES)} == {given[k][2] for k in kept}
    assert all(r["documents"] == 1 and r["tokens"] >= 0 for r in report)


def test_tokens_are_counted_while_the_stages_run(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(0, "a", "x"), (1, "b", "y")], "doc_id long, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    begun = threading.Event()

    def drop_first(spark, docs, data_dir):
        begun.set()
        return docs.where("doc_id > 0")

    def count_once_a_stage_runs(spark, data_dir):
        assert begun.wait(20)
        return spark.createDataFrame([(0, 3), (1, 5)], "doc_id long, n_tokens long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", drop_first)])
    monkeypatch.setattr(corpus_pipeline, "document_token_counts", count_once_a_stage_runs)
    report = {tuple(r) for r in corpus_pipeline.source_tokens(spark, str(tmp_path)).collect()}
    assert report == {(0, "input", "a", 1, 3), (0, "input", "b", 1, 5), (1, "first", "b", 1, 5)}


def test_rare_domains_and_rates_below_one_count(spark):
    model = [{"word": "", "odds": [0.0, -6.2]}]  # every text belongs to the second domain by 0.2%
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for row in mixing.add_posteriors(docs, model).collect():
        assert row["posterior"][1] == 0.002 and sum(row["posterior"]) == 1
    rows = [(k, f"common text {'fine' if k % 2 else 'bad'} number {k}") for k in range(2000)]
    labelled = spark.createDataFrame([(k, "good" if k % 2 else "poor") for k in range(1000)], "doc_id long, domain string")
    docs, targets = spark.createDataFrame(rows, "doc_id long, text string"), {"good": 0.56, "poor": 0.44}
    rates = [r["rate"] for r in mixing.mix(docs, labelled, targets).where("doc_id % 2 = 0").collect()]
    assert all(0.7 < r < 0.93 for r in rates)
    assert abs(mixing.draw(docs, labelled, targets).where("doc_id % 2 = 0").count() - sum(rates)) < 40


def test_a_rare_language_keeps_its_model(spark):
    draw = random.Random(2)
    make = lambda letters, n: " ".join("".join(draw.choices(letters, k=4)) for _ in range(n))
    rows = [(k, make("abcdefg" if k % 2 else "ghijklm", 60), "aa" if k % 2 else "bb") for k in range(200)]
    rows += [(300, make("xyz", 5), "cc"), (301, make("xyz", 30), None), (302, "\U00020020", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = languages.fit_languages(docs, max_ngrams=120)
    found = {r["doc_id"]: r["lang_pred"] for r in languages.predict_languages(docs, models).collect()}
    assert found[301] == "cc" and found[302] != "und"
