import random

from hushwire.llm import token_counts
from hushwire.llm.tokens import PieceEncoder, load_tokenizer, tokenizer_file
from tests.llm.conftest import odd_documents, prose

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def test_counts(odd_docs, no_docs):
    path = tokenizer_file(FILES[0])
    t = load_tokenizer(path)
    rows = odd_docs.select("doc_id", token_counts.token_count(odd_docs.text, path).alias("n")).collect()
    want = [(i or 0, len(t.encode(x or "", add_special_tokens=False).ids)) for i, x in odd_documents()]
    assert sorted((r.doc_id or 0, r.n) for r in rows) == sorted(want)
    assert no_docs.select(token_counts.token_count(no_docs.text, path)).collect() == []


def test_splicing_at_any_cut():
    t = load_tokenizer(tokenizer_file(FILES[0]))
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\n\n ", "don't", "é", " ", "漢字", "漢字，漢。", "a.b", "12345", "<|endoftext|>", "...", "\x1c", "😀", "a" * 70]
    for k in range(60):
        words = prose(k, 60).split()
        text = "".join(rng.choice(parts) if rng.random() < 0.3 else " " + rng.choice(words) for _ in range(300))
        want = len(t.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_long(t, text, chunk=rng.randint(40, 400), overlap=rng.randint(5, 60)) == want


def test_long_texts_without_spaces():
    """Punctuation is enough to splice at; a text without any is encoded about twice."""
    t, rng = load_tokenizer(tokenizer_file(FILES[0])), random.Random(2)
    for stops in ("，。", ""):
        text = "".join(rng.choice("山川水火土木金石田日月星人口手足") + (rng.choice(stops) if stops and rng.random() < 0.1 else "") for _ in range(60_000))
        encoded = []

        class Counting:
            def encode(self, part, add_special_tokens):
                encoded.append(len(part))
                return t.encode(part, add_special_tokens=add_special_tokens)

        want = len(t.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_long(Counting(), text, chunk=2000, overlap=100) == want
        assert sum(encoded) < (1.3 if stops else 5) * len(text)


def test_piecewise_ids_equal_whole_texts(spark, sf001):
    texts = [t or "" for _, t in odd_documents()]
    texts += [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    texts += [" lead", "trail ", "a \nb", "a\n b", "tab\t x", "\xa0 x", "x\xa0 y", "İ Σ ΑΣ ς", "e ́x", "\x1c x\x1c y", "\n", "\na", "a\n",
              "a.\nb, c!\n\nd e\u0301. f\n.g it's.\nit's \n", "a\r\nb c.\x85\nd ...\n... x#\n#y", "a.\n b.\nc.\nd. 1.\n2,"]
    for name in FILES:
        e = PieceEncoder(tokenizer_file(name))
        for text, data in zip(texts, e.encode(texts), strict=True):
            assert data == e.whole(text)
