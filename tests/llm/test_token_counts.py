"""Token counts against the tokenizer itself; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tierload.llm import token_counts
from tierload.llm.token_counts import TokenLengths, with_token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def lengths():
    return TokenLengths(open(PATH, encoding="utf-8").read())


def whole(text: str) -> int:
    return len(Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False))


def test_every_character_is_split_as_the_tokenizer_does(lengths):
    library = lengths.tokenizer
    for code in [*range(0xD800), *range(0xE000, 0x30000, 7)]:
        c = chr(code)
        text = f"a{c}b1{c}! {c} 'S{c.upper()} é{c}'ll"
        split = library.normalizer.normalize_str(text)
        want = [split[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(split)]
        assert lengths.words(text) == want, hex(code)


def test_counts_equal_whole_encoding(spark, monkeypatch):
    rnd = random.Random(3)
    stems = ["Straße", "naïve", "don't", "WE'LL", "x²", "ΑΣ", "北京", "12,345.6", "<|endoftext|>", "<|ENDOFTEXT|>", "🙂🙂", "a_b", "İ", "\t\n", "", "==>", "\x1d"]
    texts = [" ".join("".join(rnd.choices(stems, k=rnd.randint(1, 3))) for _ in range(rnd.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " ", "word " * 300_000, "x" * 5_000, texts[0], texts[0]]
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, `a.b` string, n_tokens int").repartition(4)
    got = {r["doc_id"]: r for r in with_token_counts(docs, PATH).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r["n_tokens"], r["n_bytes"], r["n_tokens_"]) == (5, len((t or "").encode()), whole(t)), t
        assert r["over_limit"] == (r["n_tokens_"] > 2048)
    assert with_token_counts(docs.where("false"), PATH).count() == 0


def test_slices_and_forgotten_words_change_nothing(lengths, monkeypatch):
    text = "Some words, aren't they?  <|endoftext|> 2024 " * 20
    monkeypatch.setattr(token_counts, "SLICE", 7)
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    assert [lengths.count(text) for _ in range(2)] == [whole(text)] * 2


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        TokenLengths(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
