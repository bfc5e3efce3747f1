"""BPE against the tokenizers library, on the given documents and on odd texts made up for the test."""

import os

import pytest

from pedalcast.llm import bpe, queries

ODD = ["Hello World's  it’s İstanbul ΑΣ ß ﬁ \u0085 a​b \x1c x <|endoftext|> <|ENDOFTEXT|>x12½ don'T 'S é ",
       "<|startoftext|>a<|endoftext|>", "퟿\x00͸ \U0001f468‍\U0001f469 क्षि ①²", "", "   ", "aaaa" * 3000,
       "ẛ̣ Å ́x ǅ", "a_b-c...!!! '''s 'll'd"]


@pytest.fixture(scope="module")
def files():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenizers.Tokenizer.from_file(path), bpe.read_vocabulary(path)


def test_odd_texts(files):
    library, spec = files
    model = bpe.BpeModel(spec)
    for text in ODD:
        want = library.encode(text, add_special_tokens=False).ids
        assert model.encode(text) == want, text[:50]
        assert model.decode(want) == library.decode(want, skip_special_tokens=False)


def test_rows_and_clashing_names(spark, files):
    _, spec = files
    df = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (2, "the the", None), (2, "the the", None)],
                               "doc_id long, text string, token_ids string")
    out = bpe.decode(bpe.encode(df, spec), spec).orderBy("doc_id").collect()
    assert [len(r.token_ids) for r in out] == [0, 0, 2, 2] and out[3].decoded == "the</w> the</w>"
    assert bpe.encode(df.limit(0), spec).count() == 0


def test_documents(spark, sf0001, files):
    import hashlib

    library, _ = files
    got = {r.doc_id: r for r in queries.token_digests(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert len(got) == len(docs)
    for d in docs:
        ids = library.encode(d.text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        text = hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        assert (got[d.doc_id].n_tokens, got[d.doc_id].ids_sha256, got[d.doc_id].decoded_sha256) == (len(ids), digest, text)
