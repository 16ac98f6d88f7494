import corpus_pipeline
from tests.llm.conftest import odd_documents, prose


def stages(spark, folder):
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test-stage")
        out[name] = docs
    return out


def write(spark, folder, rows):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(50, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_decisions_take_effect(spark, tmp_path):
    shared = prose(40, 90)
    rows = [*odd_documents(), (30, prose(30, 200)), (31, prose(31, 100) + " " + prose(50, 40)),
            (32, prose(32, 150) + " " + shared), (33, prose(33, 150) + " " + shared)]
    write(spark, tmp_path, rows)
    done = stages(spark, str(tmp_path))
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in done.items()}
    assert not ids["language"] & {6, 7, 8} and {1, 4, 30, 31, 32, 33} <= ids["language"]
    assert ids["language"] - ids["near duplicates"] == {2, 3, 5, 11}
    assert done["near duplicates"].where("doc_id = 4").count() == 1
    cut = {r.doc_id: r for r in done["repeated passages"].collect()}
    assert cut[30].text == prose(30, 200) and all(len(cut[i].text) < len(prose(i, 150)) + 2 for i in (32, 33))
    assert all(r.n_chars == len(r.text) for r in cut.values())
    assert ids["repeated passages"] - ids["benchmarks"] == {31}
    assert ids["packing"] == ids["benchmarks"]
    assert all(df.columns == done["language"].columns for name, df in done.items() if name != "packing")


def test_passage_of_51_words(spark, tmp_path):
    """Over 50 words count as a passage, also where they take few bytes."""
    words = [w for w in prose(60, 200).split() if len(w) < 7]
    shared, short = " ".join(words[:51]), " ".join(words[51:101])
    assert len(shared) < 400 and len(short.split()) == 50
    write(spark, tmp_path, [(i, f"{prose(i, 150)} {shared} {prose(i + 20, 9)} {short} {prose(i + 40, 9)}") for i in (1, 2)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = corpus_pipeline.without_repeated_passages(spark, docs, str(tmp_path)).collect()
    assert len(left) == 2 and all(shared not in r.text and short in r.text for r in left)


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_table(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 50
