import gc
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelflife.llm import token_files as tf


def best_cost(counts, max_bits):
    """Least total bits of a prefix code with limited lengths, by trying all lengths that fill the code space."""
    counts = sorted(counts, reverse=True)

    def least(i, free, shortest):
        if i == len(counts):
            return 0
        return min((n * counts[i] + least(i + 1, free - 2 ** (max_bits - n), n)
                    for n in range(shortest, max_bits + 1) if free >= 2 ** (max_bits - n)), default=10**9)

    return least(0, 2**max_bits, 1)


@pytest.mark.parametrize("counts", [[1, 1], [100, 1, 1, 1, 1], [1, 2, 4, 8, 16, 32], [5, 5, 5, 5, 5, 5, 5]])
def test_code_lengths_are_the_best_possible(counts):
    lengths = tf.code_lengths(dict(enumerate(counts)), max_bits=4)
    assert max(lengths.values()) <= 4 and sum(2.0 ** -n for n in lengths.values()) <= 1
    assert sum(n * counts[t] for t, n in lengths.items()) == best_cost(counts, 4)


def test_files_return_the_librarys_ids(spark, documents):
    definition = tf.default_tokenizer()
    library = Tokenizer.from_str(definition)
    texts = ["", None, " \n", "Hello, WORLD! It's 1999.", "É́cole ΣΑΣ ẞ İ <|endoftext|>\x1fx y", "word " * 3000,
             "a" * 3000, "漢字 😀 x", "Ça déjà, ÀÉÎÕÜß! l'été naïve... ÿ×÷ µª½ ñandú#x1", "".join(map(chr, range(32, 700))),
             " ".join(map(chr, range(32, 700))), *[f"text number {i} " * (i % 60) for i in range(300)]]
    rows = [(5000 - 7 * i, t) for i, t in enumerate(texts)] + [(5000, "again"), (None, "no id")]
    folder = tf.new_folder(spark)
    tf.write_token_files(documents(*rows), folder, definition, end_id=2)
    got = tf.read_token_files(spark, folder).orderBy("start").collect()
    expected = {(d, tuple(library.encode(t or "", add_special_tokens=False).ids) + (2,)) for d, t in rows}
    assert len(got) == len(rows) and {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got} == expected
    assert [r.doc_id for r in got] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d or 0))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    sums = tf.read_token_files(spark, folder, tf.crc32, "long").agg(F.sum("ids")).first()[0]
    assert sums == sum(zlib.crc32(r.ids) for r in got)


def test_other_vocabularies_see_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = ["Upper and  lower CASE\n", "", "x<|endoftext|>"]
    found = [np.frombuffer(x, "<u4").tolist() for x in tf.WordTokenizer(definition).encode(texts)]
    assert found == [Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids for t in texts]


def test_empty_table(spark, documents):
    folder = tf.new_folder(spark)
    tf.write_token_files(documents(), folder, tf.default_tokenizer(), end_id=2)
    assert tf.read_token_files(spark, folder).count() == 0


def test_a_repeated_word_is_looked_up_once():
    class Counted(dict):
        reads = 0

        def __getitem__(self, word):
            self.reads += 1
            return super().__getitem__(word)

    coder = tf.WordTokenizer(tf.default_tokenizer())
    coder.words = Counted()
    once, often = coder.encode(["word", " word\n" * 1000])
    assert often == once * 1000 and coder.words.reads <= 2


def test_new_words_leave_nothing_for_the_garbage_collector():
    tokenizer = tf.WordTokenizer(tf.default_tokenizer())
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = " ".join(a + b + c + "x" for a in letters for b in letters for c in letters)
    tokenizer.encode(["a"])
    gc.collect()
    runs = []
    gc.callbacks.append(lambda phase, _: runs.append(phase))
    try:
        assert len(tokenizer.encode([text])[0]) >= 4 * 26**3
    finally:
        gc.callbacks.pop()
    assert runs.count("start") <= 2
