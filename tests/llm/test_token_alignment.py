import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelflife.llm import token_alignment
from shelflife.llm.token_alignment import Alignment, align_tokens, default_vocabularies


@pytest.fixture(scope="module")
def tokenizers():
    """Both libraries applied to a whole text: ids and the bytes of each."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Byte-level vocabularies write each byte as a character: printable Latin ones as they are, others from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def both(text):
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        names = [second.id_to_piece(i) for i in b]
        return ([(i, bytes(byte[c] for c in first.id_to_token(i))) for i in a],
                [(i, bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode()) for i, n in zip(b, names, strict=True)])
    return both


def expected(rows, both):
    """Links by comparing all byte ranges, groups by common ends."""
    docs, counts = [], Counter()
    for doc, text in rows:
        a, b = both(text) if text else ([], [])
        if text and not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            a, b = [], []
        spans = [[(i, int(e) - len(x), int(e)) for (i, x), e in zip(side, np.cumsum([len(x) for _, x in side]), strict=True)] for side in (a, b)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        common = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans)
                  for low, high in zip([0, *common], common, strict=False)]
        counts.update(links)
        docs.append((doc, len(a), len(b), len(groups), links, ";".join(groups)))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return sorted(((doc, a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), text)
                   for doc, a, b, g, links, text in docs), key=repr)


def found(docs):
    return sorted((tuple(r) for r in align_tokens(docs, *default_vocabularies()).collect()), key=repr)


def test_equals_both_libraries_on_whole_texts(documents, tokenizers, monkeypatch):
    for name, few in (("CHUNK", 700), ("IDS", 300)):
        monkeypatch.setattr(token_alignment, name, few)
    rng = random.Random(3)
    bits = ["the", "Unbelievably", "naïve", " ", "  ", "\n", "\t ", "\u00a0", "\u3000", "漢字", "don't", "3.14", "😀", "e\u0301", "...", "<s>", "\0", "'", "é", "\u2028", "\x85"]
    made = [rng.choice(["", " ", "  "]) + "".join(rng.choice(bits) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(150)]
    made += [None, "", " ", "  ", "x", "<|endoftext|> and </s>", "holds ▁ itself", made[0], "long " * 2000, "x" * 5000]
    rows = list(enumerate(made)) + [(None, "no id"), (None, "no id"), (2, "same id")]
    assert found(documents(*rows)) == expected(rows, tokenizers)


def test_empty_table(documents):
    assert found(documents()) == []


def test_counts_are_joined_once_per_pair(documents):
    plan = align_tokens(documents("some text"), *default_vocabularies())._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Generate explode(parts") < plan.find("Join ")


def test_long_groups():
    # Ends alternate, so that all tokens but the last overlap in one chain.
    a, b = np.append(np.arange(2, 20_000, 2), 20_001), np.arange(1, 20_002, 2)
    found = Alignment(a, b)
    assert len(found.links[0]) == len(a) + len(b) - 1
    assert set(found.groups[0]) | set(found.groups[1]) == {0}
