import base64
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from shelflife.llm import byte_bpe

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", "  ", "a" * 5000, " \x1c\x1d x\x85  y", "'s't 'LL", "\n\n  hi  \t", "é́😀👨‍👩‍👧 " * 50, "abc" * 300 + "!" * 700,
         "\x00\x01", "١٢٣ ½ⅷ", "漢字かな" * 200, "The quick brown fox isn't here.\r\n", "word " * 20000]


def library(ranks):
    tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})


def test_ids_equal_the_librarys_and_decode_to_the_text():
    ranks = byte_bpe.default_ranks()
    own, reference = byte_bpe.encoder(ranks), library(ranks)
    rng = random.Random(5)
    noise = ["".join(chr(rng.choice([32, 10, 39, rng.randrange(33, 1500), rng.randrange(97, 123)])) for _ in range(n))
             for n in (3, 40, 400, 4000)]
    # Pieces around the longest that is merged in a matrix, and longer ones.
    texts = TEXTS + noise + [" " + "".join(rng.choices("abcdefgh", k=n)) for n in (*range(250, 262), 3000)]
    found = own.encode([t.encode() for t in texts]).to_pylist()
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
    assert own.decode(found).to_pylist() == [t.encode() for t in texts]


def test_columns_keep_rows_and_nulls(documents):
    ranks = byte_bpe.default_ranks()
    docs = documents(*TEXTS, None, "same", "same")
    got = docs.select("doc_id", "text", byte_bpe.encode_column(F.col("text"), ranks).alias("ids"))
    got = got.withColumn("back", byte_bpe.decode_column(F.col("ids"), ranks)).collect()
    assert len(got) == len(TEXTS) + 3 and all(bytes(r.back).decode() == (r.text or "") for r in got)
    assert documents().select(byte_bpe.encode_column(F.col("text"), ranks)).count() == 0
