"""The language model against a plain calculation with dictionaries, and how it stores its numbers."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lares.llm import ngrams
from lares.llm.arrays import Numbers

WORD = re.compile("[^\x20\x09-\x0d]+")
BEGIN, END = "<begin>", "<end of text>"


def words(text):
    return [BEGIN, *(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")), END]


class PlainModel:
    """Interpolated modified Kneser-Ney over word triples, straight from its formulas."""

    def __init__(self, texts):
        split = [words(t) for t in texts]
        self.words = Counter(w for s in split for w in s[1:])
        pairs = Counter(p for s in split for p in zip(s, s[1:]))
        triples = Counter(t for s in split for t in zip(s, s[1:], s[2:]))
        pair_kinds = Counter(t[1:] for t in triples)
        word_kinds = Counter(p[1] for p in pairs)
        self.levels = [
            self.level(word_kinds, word_kinds, 0),
            self.level({p: n if p[0] == BEGIN else pair_kinds[p] for p, n in pairs.items()}, pair_kinds, 1),
            self.level(triples, triples, 2),
        ]

    @staticmethod
    def level(counts, seen, context):
        sizes = Counter(seen.values())
        off = ngrams.discounts(np.array([sizes[k] for k in (1, 2, 3, 4)]))
        total, rest = Counter(), Counter()
        for key, n in counts.items():
            before = key[:context] if context else ()
            total[before] += n
            rest[before] += off[min(n, 3)]
        return counts, off, total, rest

    def chance(self, *key):
        """Chance of the last word after the ones before it."""
        counts, off, total, rest = self.levels[len(key) - 1]
        lower = self.chance(*key[1:]) if len(key) > 1 else 1 / (len(self.words) + 1)
        before = key[:-1]
        if not total[before]:
            return lower
        n = counts.get(key if before else key[0], 0)
        return (max(n - off[min(n, 3)], 0) + rest[before] * lower) / total[before]

    def score(self, text):
        s = words(text)
        return sum(math.log10(self.chance(*s[max(at - 2, 0) : at + 1])) for at in range(1, len(s)))

    def base(self, text):
        n = sum(self.words.values()) + 0.5 * (len(self.words) + 1)
        return sum(math.log10((self.words[w] + 0.5) / n) for w in words(text)[1:])


def test_scores_equal_a_plain_calculation(spark):
    rng = random.Random(8)
    known = ["".join(rng.choices("abcdeFÉ", k=rng.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(rng.choices(known, range(60, 0, -1), k=rng.randint(1, 90))) for _ in range(150)]
    # One word and one pair occur more than 255 times; some words are only in the texts held out.
    texts += [None, "", " \n", "the cat " * 300, texts[3], texts[3], "one two\tnever SEEN", "never"]
    out = {k for k in range(len(texts)) if k % 5 == 1} | {len(texts) - 1, len(texts) - 2}
    rows = [(k, t, k in out) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, out boolean")
    found = {r.doc_id: r for r in ngrams.score_texts(docs, F.col("out")).collect()}
    plain = PlainModel([t for k, t in enumerate(texts) if k not in out])
    assert found.keys() == set(range(len(texts)))
    for k, text in enumerate(texts):
        split, row = words(text)[1:], found[k]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (k in out, len(split), sum(plain.words.values()))
        assert row.n_known == sum(w in plain.words for w in split)
        assert row.base_score == pytest.approx(plain.base(text), rel=1e-9)
        assert row.score == pytest.approx(plain.score(text), rel=1e-9)


def test_words_of_many_texts_are_read_at_once():
    long = "x" * 40
    texts = ["The cat\x0bthe", None, f" {long}\t{long}y É\x1cé ", "", "abcdefgh abcdefghi abcdefgh"]
    split = [words(text)[1:] for text in texts]
    hashes, lengths = ngrams.words_of(texts)
    assert lengths.tolist() == [len(some) for some in split]
    met = dict(zip(sum(split, []), hashes.tolist()))
    assert len(set(met.values())) == len(met) and [met[word] for word in sum(split, [])] == hashes.tolist()


def test_an_untrained_model_scores_every_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert all(np.isfinite(r.score) and r.n_known == 0 for r in ngrams.score_texts(docs, F.lit(True)).collect())
    assert ngrams.score_texts(docs.limit(0), F.lit(False)).count() == 0


@pytest.mark.parametrize("bits, ranges", [(5, 3), (34, 7), (36, 1), (40, 5), (64, 4)])
def test_keys_are_found_where_they_are_stored(tmp_path, bits, ranges):
    rng = random.Random(bits)
    keys = np.array(sorted({rng.randrange(2**bits) for _ in range(3000)} | {0, 2**bits - 1}), "u8")
    asked = np.unique(np.concatenate([keys, keys[:-1] + np.uint64(1), keys[1:] - np.uint64(1)]))
    bounds = ngrams.even_bounds(ranges, bits)
    for k in range(ranges):
        inside = lambda some: some[np.searchsorted(bounds, some, "right") == k]
        uri, pages = str(tmp_path / f"{k}"), ngrams.range_pages(bounds, k)
        ngrams.SortedKeys.write(uri, *pages, inside(keys))
        stored = ngrams.SortedKeys(uri, *pages, len(inside(keys)))
        assert (stored.all() == inside(keys)).all()
        at, hit = stored.find(inside(asked))
        assert (hit == np.isin(inside(asked), keys)).all()
        assert (inside(keys)[at[hit]] == inside(asked)[hit]).all()


def test_numbers_of_any_size_come_back(tmp_path):
    values = np.array([0, 1, 254, 255, 256, 2**40, 7])
    Numbers.write(str(tmp_path / "n"), values)
    stored = Numbers(str(tmp_path / "n"), len(values))
    assert (stored.all() == values).all() and (stored[np.array([5, 0, 3])] == values[[5, 0, 3]]).all()
    Numbers.write(str(tmp_path / "none"), values[:0])
    assert not len(Numbers(str(tmp_path / "none"), 0).all())
