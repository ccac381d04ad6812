"""Learned text operators on held-out rows, and the pipeline's stages on whole small tables."""

from __future__ import annotations

import itertools
import random

import numpy as np

from heliomap.llm import layouts, main_text, quality_classifier, toxicity


def labelled_texts(count, seed):
    """Invented texts; label 1 has slurs of a made-up stem, about every tenth word of a passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeiounrst", k=rng.randint(3, 8)))
    for i in range(count):
        found = [word() for _ in range(rng.randint(30, 300))]
        if i % 4 == 0:
            at = rng.randrange(len(found) - 20)
            found[at:at + 20] = [f"blarg{word()[:3]}" if j % 5 == 0 else w for j, w in enumerate(found[at:at + 20])]
        yield " ".join(found), int(i % 4 == 0)


def test_toxic_passages_are_found_in_new_texts():
    model = toxicity.fit(labelled_texts(400, 1))
    right = sum((model.probability(t) >= 0.5) == bool(y) for t, y in labelled_texts(200, 2))
    assert right >= 196
    assert model.probability(None) == model.probability("") < 0.5
    assert toxicity.fit([]).probability("any text") < 0.5 and toxicity.fit([("a b", 1)]).probability("a b") < 0.5


def test_every_occurrence_of_a_word_scores():
    """A later passage that reuses a made-up slur is found too, and repeated weak words add up."""
    model = toxicity.ToxicityModel({"blarg": 2.0}, toll=0.05, rate=1.0, log_k=0.0, cut=5.0)
    found, count = model.segments("blarg " + "plain " * 100 + "blarg and blarg")
    assert count == 104 and [(a, b, round(s, 6)) for a, b, s in found] == [(0, 1, 2.0), (101, 104, 3.95)]
    assert model.probability("blarg") < 0.5 < model.probability("blarg " * 9)


def test_segments_equal_a_search_over_all_intervals():
    """The best interval must be among the segments, and the segments must not overlap."""
    rng = random.Random(4)
    for _ in range(200):
        hits = sorted({rng.randrange(30): rng.uniform(0.1, 3) for _ in range(rng.randint(1, 12))}.items())
        toll = rng.uniform(0.05, 1)
        scores = [dict(hits).get(i, -toll) for i in range(30)]
        best = max(sum(scores[a:b]) for a, b in itertools.combinations(range(31), 2))
        found = toxicity._maximal_segments(hits, toll)
        assert abs(max(s for _, _, s in found) - best) < 1e-9
        assert all(abs(sum(scores[a:b]) - s) < 1e-9 for a, b, s in found)
        assert all(x[1] <= y[0] for x, y in itertools.pairwise(found))


def test_quality_scores_of_new_texts():
    """Junk is made up: every word carries signs, or is repeated."""
    def rows(count, seed):
        for i, (text, _) in enumerate(labelled_texts(count, seed)):
            junk = [lambda t: " ".join(f"{w}$$" for w in t.split()), lambda t: " ".join(w for w in t.split() for _ in range(9))]
            yield (text, 1) if i % 3 else (junk[i % 2](text), 0)

    model = quality_classifier.fit(rows(300, 5))
    assert sum((model.probability(t) >= 0.5) == bool(y) for t, y in rows(150, 6)) >= 145
    assert 0 <= model.probability(None) == model.probability("") <= 1
    assert quality_classifier.fit([]).probability("any") > 0


def test_scores_are_added_to_any_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 9), (2, None, 9), (None, "", 9)], "doc_id long, text string, score int")
    model = toxicity.fit(labelled_texts(40, 1))
    assert toxicity.with_toxicity(docs, model).count() == 3
    assert quality_classifier.with_quality(docs, quality_classifier.fit([])).where("quality is null").count() == 0
    assert toxicity.with_toxicity(docs.where("false"), model).count() == 0


def test_main_text_of_unseen_layouts(spark):
    model = main_text.fit([])
    right = 0
    for html in layouts.labelled_pages(100, seed=99):
        tree = main_text.PageTree(html)
        labels = [0]
        for node in tree.nodes[1:]:
            labels.append(labels[node.parent] if node.label is None else node.label)
        want = " ".join("".join(" " if t is None else t for i, t in tree.text if t is None or labels[i]).split())
        right += model.extract(html) == want
    assert right >= 85
    page = ('<head><title>t</title></head><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>First <b>bo</b>ld&nbsp;&amp; more text, with a '
            '<a href="/x>y">link</a>.<p>Second\n paragraph.</article><script>var a = "<p>no</p>";</script><footer>&copy; nobody</footer>')
    assert model.extract(page) == "Title First bold & more text, with a link. Second paragraph."
    odd = [None, "", "<", "<!-- open", "<script>x", "<div" * 50, "<p>" * 3000, "</p>" * 3000, "<!--" * 30_000, '<a "' * 20_000]
    rows = main_text.with_main_text(spark.createDataFrame([(i, h) for i, h in enumerate(odd)], "page_id int, html string"), model).collect()
    assert len(rows) == len(odd) and rows[0]["main_text"] == rows[1]["main_text"] == ""


def test_formulas_and_empty_drawings_hide_no_text():
    everything = main_text.MainTextModel(np.zeros(len(main_text.FEATURES)), np.zeros((len(main_text.EDGES), 2, 2)))
    page = ('<p>So <math><mi>a</mi><mo>=</mo><mspace/><msup><mi>b</mi><mn>2</mn></msup></math> holds.<svg class="icon"/> More <math/>text'
            "<svg><text>drawn</text></svg>, and the end.</p><p>Last.</p>")
    assert everything.extract(page).replace(" ,", ",") == "So a=b2 holds. More text, and the end. Last."


def test_pages_without_head_and_body_tags():
    everything = main_text.MainTextModel(np.zeros(len(main_text.FEATURES)), np.zeros((len(main_text.EDGES), 2, 2)))
    assert everything.extract("<head><title>T</title><meta charset=x><article>One <b>two</b>.</article>") == "One two."
    assert everything.extract("<title>T</title><p>One</p>") == "One"
    assert everything.extract("<html><head><script>x<y</script><style>a</style></head><body><p>One</body>") == "One"


def test_marked_articles_are_the_same_for_any_partitions(spark):
    pages = spark.createDataFrame([(f"<p>{i}</p><article>text {i % 50}</article>",) for i in range(200)] + [(None,)], "html string")
    chosen = [main_text.marked_articles(pages.repartition(n), 20) for n in (1, 17)]
    assert chosen[0] == chosen[1] and len(chosen[0]) == 20


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd):
    import corpus_pipeline
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), f"test-{name}")
        assert docs.columns == columns and docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() >= docs.count()
