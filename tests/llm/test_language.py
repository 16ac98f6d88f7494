from hushwire.llm import language
from tests.llm.conftest import odd_documents

# Invented one-line samples.
CONTENT = {"en": b"the river and the stone of the table with the window in the garden",
           "de": "der Fluss und die Brücke mit dem Fenster über der Straße in dem Garten".encode()}


def test_held_out_accuracy(spark, sf001):
    rows = language.document_languages(spark, sf001).collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    test = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and len(test) > 40
    assert sum(r.lang_pred == truth[r.doc_id] for r in test) >= 0.97 * len(test)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(odd_docs):
    rows = odd_docs.select("doc_id", "text", language.language_of(odd_docs.text, CONTENT).alias("p")).collect()
    assert len(rows) == len(odd_documents())
    for r in rows:
        lettered = any(map(str.isalpha, r.text or ""))
        assert r.p.lang in (CONTENT if lettered else {"und"})
        assert lettered or (r.p.rejected and r.p.score == 0)


def test_choice_and_tie():
    c = language.Compressors(CONTENT)
    assert c.classify("the window of the garden and the river")[0] == "en"
    assert c.classify("die Brücke über der Straße mit dem Fluss")[0] == "de"
    assert c.classify("z")[2]


def test_samples_are_bounded_and_survive_nulls(odd_docs, no_docs):
    got = language.samples(odd_docs)
    assert list(got) == ["en"] and len(got["en"]) <= language.SAMPLE_DOCS * (language.SAMPLE_CHARS * 4 + 1)
    assert language.samples(no_docs) == {}
    assert no_docs.select(language.language_of(no_docs.text, {})).collect() == []
