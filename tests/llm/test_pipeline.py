"""The whole pipeline on the smallest tables: what each stage drops, and that what it keeps stays as it was."""

import corpus_pipeline
from berthlake.sources.tables import read_table


def test_stages_keep_columns_and_drop_some_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").selectExpr("*", "'mine' as toxic", "lang as bench_hits")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns
        assert after.where("toxic != 'mine'").count() == 0
        docs = after.checkpoint()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[2] > sizes[0] / 2
    assert sizes[4] == sizes[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    words = [f"w{i}" for i in range(100)]
    changed = lambda *places: " ".join("other" if i in places else w for i, w in enumerate(words))
    # Two changed words leave 86 of 106 shingles shared, three leave 81 of 111.
    docs = spark.createDataFrame([(1, changed()), (2, changed(30, 60)), (3, changed(20, 50, 80))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}


def test_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_every_step_takes_odd_documents(spark, tmp_path):
    """Made-up rows: no text, no id, repeats, a long text, and columns named like those that steps add."""
    text = "The harbour master wrote down every ship that came in that day."
    rows = [(1, None), (2, ""), (3, text), (3, text), (3, "Another text."), (None, text), (None, text), (4, "rope " * 40000)]
    schema = "doc_id long, text string, n_words string, `toxic` int, spans string, component_id string, id int"
    labels, benchmark = "doc_id long, quality int, toxic int", "item_id string, text string"
    for given, left in ((rows, 7), ([], 0)):
        folder = tmp_path / str(len(given))
        spark.createDataFrame([(i, i % 2, i % 2) for i, _ in given if i], labels).write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([("b", "nothing like it")] if given else [], benchmark).write.parquet(f"{folder}/benchmark.parquet")
        odd = spark.createDataFrame([(*r, "w", 7, "s", "c", 1) for r in given], schema)
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, odd, str(folder))
            if name == "packing":
                assert {r.doc_id for r in found.collect()} == {i for i, _ in given}
                continue
            assert found.columns == odd.columns
            if name == "near copies":
                assert found.count() == left
            elif name != "toxicity":
                assert found.count() == len(given)
            else:
                found.collect()
