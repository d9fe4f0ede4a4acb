"""Main texts, spelling variants and phrases against plain calculations; all texts and pages are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lares.llm.maintext import extract_main_text, main_text
from lares.llm.phrases import ChunkPhrases, PhraseSums, collocations, parse, phrase_dictionary, write_phrases
from lares.llm.spellings import document_words, group_spellings
from lares.llm.staging import stage

PARAGRAPHS = ["The first paragraph says a good deal about the matter at hand.", "Short one.", "The last &lt;p&gt; closes it."]
ARTICLE = "".join(f"<p>{text}" for text in PARAGRAPHS)
WANTED = "\n".join(PARAGRAPHS).replace("&lt;", "<").replace("&gt;", ">")
AROUND = """<html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav>
<div class="cookie-notice">We use cookies, as everybody does, and you will have to agree to them at once.</div>%s
<section id="comments"><article class="comment"><p>A reader's comment, which is longer than the article itself, and goes on
and on, about this and that, until nobody reads it any more, and then a bit further.</article></section>
<aside>Side</aside><form><label>Name</label></form><script>var t = "</p>";</script><footer>&copy; The Site</footer></body></html>"""


@pytest.mark.parametrize(
    "html, text",
    [
        (AROUND % f"<article>{ARTICLE}</article>", WANTED),
        (AROUND % f'<div class="text">{ARTICLE}</div>', WANTED),
        (AROUND % f"<div><section>{ARTICLE}</section><section>{ARTICLE}</section></div>", f"{WANTED}\n{WANTED}"),
        (AROUND % f"<article><header><h1>Title</h1></header>{ARTICLE}<div class=ad>Buy!</div></article>", f"Title\n{WANTED}"),
        ("<div><a href=1>One</a> <a href=2>Two</a></div><div>" + ARTICLE + "</div>", WANTED),
        ("<p>one\n two<br>three&nbsp;<b>fo</b>ur", "one two three four"),
        ("just text &amp more", "just text & more"),
        ("a < b <p title=it's>c</p><!-- d", "a < b\nc"),
        ("<article><p>cut off &amp; <a hre", "cut off &"),
        ("<script>only()</script>", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_the_article_is_all_that_is_left_of_a_page(html, text):
    assert main_text(html) == text


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", ARTICLE, "x"), (1, "u", ARTICLE, "x"), (None, None, None, None), (2, "v", "<p>" + "é " * 200_000, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages).collect()
    assert sorted(r.n_chars for r in found) == [0, len(WANTED), len(WANTED), 399_999]
    assert all(r.n_chars == len(r.text) for r in found)
    assert extract_main_text(pages.limit(0)).count() == 0


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes b of a."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spellings_equal_a_comparison_of_all_words(spark):
    rng = random.Random(11)
    stems = ["".join(rng.choices("abiqé", k=rng.randint(6, 10))) for _ in range(25)]
    words = [s for k, s in enumerate(stems) for _ in range(3 ** (k % 6))]
    for _ in range(300):
        word = rng.choice(stems)
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "a", "i", "xq"]) + word[at + rng.randint(0, 1) :])
    texts = [" ".join(words[k::7]).title().replace(" ", "-", 3) for k in range(7)] + [None, "", "short", "Only-Once-ever-xyzxyzxyz"]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n long")

    lowered = [re.sub("[A-Z]", lambda m: m.group().lower(), t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    around = {w: sorted((o for o in counts if near(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: others[0] if others and counts[others[0]] >= 10 * counts[w] else None for w, others in around.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = {r.word: r for r in group_spellings(document_words(docs)).collect()}
    assert found.keys() == counts.keys() and any(form.values())
    for word, r in found.items():
        assert (r.form, r.root, r.n, r.n_near) == (form[word], root(word), counts[word], len(around[word]))
        assert r.form_n == (counts[r.form] if r.form else None)
    assert group_spellings(document_words(docs.limit(0))).count() == 0


def test_phrases_equal_a_count_of_all_texts(spark):
    rng = random.Random(12)
    phrases = ["new york city", "as a matter of fact", "the", "a", "of", "Ünder", "x y", "a a a a a"]
    texts = ["".join(rng.choice(phrases) + rng.choice([" ", " ", " ", "\t", ". ", ",\n"]) for _ in range(60)) for _ in range(40)]
    texts += [texts[0]] * 30 + [None, "", " . ", "word"]
    rows = [(t, [None, "en", "a\nb"][k % 3], k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, lang string, n long")

    counts, total = Counter(), Counter()
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[k : k + size]) for size in (1, 2, 3, 4) for k in range(len(words) - size + 1))
    often = {p: n for p, n in counts.items() if n >= 30 and len(p) > 2}
    around = Counter()
    for (lang, *words), n in often.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                part = (lang, *words[k : k + size])
                around[part] = max(around[part], n)
    ranked = defaultdict(list)
    for (lang, *words), a in often.items():
        halves = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(halves))
        if 100 * around[lang, *words] < 80 * a:
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    wanted = {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, some in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(some)[:20], 1)
    }
    assert wanted and set(map(tuple, collocations(docs, top=20).collect())) == wanted
    assert phrase_dictionary(docs).where("n > 10").count() > 0
    assert collocations(docs.limit(0)).count() == 0


def test_a_task_writes_a_phrase_once():
    place, chunks, kept = parse([None, "New\t york , a", "new york!A"], every=1 << 60)
    assert (place.tolist(), chunks, kept.tolist()) == ([1, 2], ["new york.a"] * 2, [3, 3])
    sums = PhraseSums()
    for row in ["2\n3\nnew york city\nen", "3\n2\nnew york.a\nen"]:
        sums.add(ChunkPhrases([row]), lambda keys: keys == keys)
    counts = {"new": 5, "york": 5, "city": 2, "new york": 5, "york city": 2, "new york city": 2}
    assert sorted(sums.rows()) == sorted(("en", phrase, phrase.count(" ") + 1, n) for phrase, n in counts.items())


def test_of_all_tasks_one_writes_a_phrase(spark):
    rows = [("en", f"word{k} new york", 3, 2) for k in range(60)]
    chunks = spark.createDataFrame(rows, "lang string, chunk string, kept int, n long").repartition(6)
    stored = stage(chunks.withColumn("part", F.spark_partition_id()), "chunks")
    assert stored.rdd.getNumPartitions() > 1
    written = write_phrases(stored, 30).where("size > 0")
    assert sorted(map(tuple, written.collect())) == [("en", "new", 1, 120), ("en", "new york", 2, 120), ("en", "york", 1, 120)]
