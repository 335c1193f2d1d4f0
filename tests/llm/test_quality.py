import random
import re

from shelflife.llm.quality import judge_quality

PROSE = "The cat sat on the mat and it was happy with that for a while in the sun. "


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    at = {}
    for i in range(len(words) - 4):
        at.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_measures_equal_a_plain_count(documents):
    texts = [None, "", " \t\n", "one", "a b c d e f a b c d e f", "x\n\nx\nx \n y", "é" * 50 + " 😀 # <b>", PROSE * 3,
             "a" + " " * 200 + "b" + "\t" * 70 + "c\x0b\x0cd\re", "w " * 30, "\x1f a\u00a0b c", PROSE, PROSE,
             " ".join(map(str, range(30000)))]
    got = {r.doc_id: r for r in judge_quality(documents(*texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text), i
        assert not (r.base_failed and r.kept)


def test_noise_is_far_from_prose(documents):
    # Invented texts: varied prose, and the same words as symbol noise, as a table and as shouting.
    rng = random.Random(3)
    common = "the of and to in is that for it with on a".split()

    def prose():
        return " ".join(f"{rng.choice(common)} {''.join(rng.choices('abcdefghijklmnoprstu', k=6))}" for _ in range(80))

    clean = [prose() for _ in range(40)]
    noise = [re.sub(r" ", "### ", re.sub(r"\b(the|of|and|to|in|is|that|for|it|with|on|a) ", "", clean[1])), clean[2].upper()]
    got = {r.doc_id: r.kept for r in judge_quality(documents(*clean, *noise)).collect()}
    assert all(got[i] for i in range(40)) and not got[40] and not got[41]


def test_empty_table(documents):
    assert judge_quality(documents()).count() == 0
