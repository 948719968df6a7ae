"""Token counts of whole texts, without encoding the same word twice in a task.

A tokenizer with word ends encodes each run of letters, digit or run of other
characters (a pre-token) on its own, so a text's count is the sum over its
pre-tokens. The lengths of the most frequent ones, found over all texts, are
sent to every worker as one small table. Any other pre-token is encoded where it
occurs and remembered by that worker. No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierload.llm.common import column, free_name
from tierload.sources.tables import read_parquet_table

LIMIT = 2048            # tokens; longer documents are marked
FREQUENT = 30_000       # pre-tokens in the table that all workers get
TRACKED = 65_536        # words that one frequency sketch follows
MERGED = 64             # tasks that merge the sketches of all texts before the last one does
REMEMBERED = 300_000    # pre-tokens a worker keeps before it starts anew from the table
SLICE = 1_000_000       # characters of a text handled at once

# How the tokenizer itself splits normalised text, and the same in terms of Python's `re`.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKEN = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
# Outside these characters, `re` and the tokenizer may disagree about what is a letter, a digit or a small letter.
_AGREED = re.compile("[\0-\x1b -±´-¸º»¿-΢Τ-ԯ‐-⁞₠-₿]*")


class TokenLengths(dict):
    """Number of tokens per pre-token: known ones by lookup, others encoded on first sight."""

    def __init__(self, tokenizer: str, frequent: dict[str, int] | None = None):
        """`tokenizer` is the content of a tokenizer's JSON file; it must split text by `SPLIT`."""
        super().__init__(frequent or {})
        if json.dumps(SPLIT) not in json.dumps(json.loads(tokenizer)["pre_tokenizer"]):
            raise ValueError("the tokenizer does not encode words one by one")
        self.frequent = frequent or {}
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> int:
        n = sum(len(self.tokenizer.model.tokenize(part)) for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))
        self[word] = n
        return n

    def words(self, text: str) -> list[str]:
        """The pre-tokens of a text."""
        if _AGREED.fullmatch(text):
            return _PRE_TOKEN.findall(unicodedata.normalize("NFC", text).lower())
        text = self.tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, text: str | None) -> int:
        """Tokens of a text as the tokenizer gives them, without any that it adds at the ends."""
        total = 0
        for part in _slices(text or ""):
            if any(s in part for s in self.special):
                total += len(self.tokenizer.encode(part, add_special_tokens=False))
            else:
                total += sum(map(self.__getitem__, self.words(part)))
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.frequent)
        return total


def _slices(text: str) -> Iterator[str]:
    """Parts of a text, cut at spaces, which no token spans; a part without any space stays whole."""
    start = 0
    while len(text) - start > SLICE:
        end = text.find(" ", start + SLICE)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def frequent_lengths(texts: DataFrame, text: str, tokenizer: str) -> dict[str, int]:
    """The most frequent pre-tokens of all `texts` with their numbers of tokens.

    Words between spaces are counted by a sketch per task. Sketches are merged in
    groups first, as their number grows with the texts while their size does not.
    """
    words = texts.select(F.explode(F.split(column(texts, text), " ")).alias("word"))
    sketches = words.groupBy((F.spark_partition_id() % MERGED).alias("part")) \
                    .agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
    # Grouped by a constant, an empty table gives no row, where the bare aggregate would fail.
    top = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED}), {FREQUENT})").alias("top")).first()
    lengths, seen = TokenLengths(tokenizer), Counter()
    for word, n in top["top"] if top else []:
        for part in lengths.words(word or ""):
            seen[part] += n
    return {w: lengths[w] for w, _ in seen.most_common(FREQUENT)}


def token_count(df: DataFrame, text: str, tokenizer_path: str) -> Column:
    """How many tokens each `text` of `df` has; null and empty texts have none."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    shared = df.sparkSession.sparkContext.broadcast((tokenizer, frequent_lengths(df, text, tokenizer)))

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = TokenLengths(*shared.value)
        for batch in batches:
            yield pd.Series([lengths.count(t) for t in batch], dtype="int64")

    return count(column(df, text))


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = LIMIT) -> DataFrame:
    """`docs` with `n_bytes` (of UTF-8), `n_tokens` and `over_limit`, named with underscores appended where `docs` has such columns."""
    n_bytes, n_tokens, over = (free_name(docs, n) for n in ("n_bytes", "n_tokens", "over_limit"))
    size = F.coalesce(F.octet_length(column(docs, text)), F.lit(0)).cast("bigint")
    return docs.withColumns({n_bytes: size, n_tokens: token_count(docs, text, tokenizer_path)}).withColumn(over, F.col(n_tokens) > limit)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and in tokens of the word vocabulary in the folder that TOKENIZER_DIR names."""
    docs = read_parquet_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")
