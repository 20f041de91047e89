"""Text operators against plain versions, on small rows made up for the tests."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripframe.llm import decontamination, fingerprints, html_text, language_model, personal_data, quality, tokens, url_rules

DOCS = "doc_id long, text string, spans string, score string"
ODD = [None, "", "  \t\n", "a", "A a\nA", "x" * 3000, "É é ｆ 日本語", "1 2 3 " * 2000, "don't <|endoftext|> <|startoftext|>x", "a \n b  "]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts)], DOCS)


def _tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_ids_and_decoded_texts_equal_the_library(spark):
    path, library = _tokenizer("word_bpe_49k.json")
    for row in tokens.encode(_docs(spark, ODD), path, decode=True).collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.spans == "own"


def test_token_counts_and_cuts(spark):
    path, library = _tokenizer("byte_bpe_50k.json")
    for row in tokens.token_counts(_docs(spark, ODD), path, 50).collect():
        text = ODD[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        cut = text.encode()[:row.fit_bytes].decode()
        assert len(library.encode(cut, add_special_tokens=False).ids) <= 50
        assert row.n_tokens > 50 or row.fit_bytes == row.n_bytes


def test_counts_of_all_prefixes_of_a_word():
    path, library = _tokenizer("byte_bpe_50k.json")
    word = b" internationalisation"
    counts = tokens.PrefixCounts(path).of_word(word)
    assert counts == [len(library.encode(word[:n].decode(), add_special_tokens=False).ids) for n in range(len(word) + 1)]


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(5)
    text = rng.integers(2, 6, 3000)
    index = decontamination.FMIndex(text)
    phrases = rng.integers(2, 7, (60, 4))
    want = sorted((p, i) for p, phrase in enumerate(phrases) for i in range(len(text) - 3) if (text[i:i + 4] == phrase).all())
    assert sorted(zip(*(x.tolist() for x in index.search(phrases)))) == want


def test_benchmark_passages_are_found_and_cut(spark):
    item = " ".join(f"w{i}" for i in range(14))
    texts = [f"before {item.upper()} after, {item}.", " ".join(item.split()[:9]), "Two words!", *ODD]
    benchmark = spark.createDataFrame([(1, item), (2, "two WORDS"), (3, None), (4, "..."), (None, "a a a")], "item_id long, text string")
    found = decontamination.benchmark_passages(_docs(spark, texts), benchmark)
    rows = {r.doc_id: r for r in found.collect()}
    assert [(s.first_word, s.end_word) for s in rows[0].spans] == [(1, 15), (16, 30)] and rows[0]["items"] == ["1"]
    assert rows[1].spans == [] and rows[2]["items"] == ["2"]
    assert rows[7].n_words == 3 and len(rows[7].spans) == 1 and rows[7]["items"] == []
    cut = {r.doc_id: r.text for r in decontamination.without_passages(found).collect()}
    assert cut[0] == "before  after, ." and cut[2] == "!" and cut[9] == ODD[6]


def test_blocks_of_a_benchmark_add_up(spark, monkeypatch):
    docs = _docs(spark, ["one two three four five", "four five six"])
    benchmark = spark.createDataFrame([(1, "one two"), (2, "two three"), (3, "five six")], "item_id long, text string")
    whole = decontamination.benchmark_passages(docs, benchmark, 2).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 5)
    assert decontamination.benchmark_passages(docs, benchmark, 2).collect() == whole


def test_exact_spans_of_personal_data(spark):
    # Addresses and numbers are made up for this test.
    texts = ["mail a.b@c.example.org, or 10.0.0.255 and 10.0.0.256", "4111 1111 1111 1111 and 4111111111111112", "é +1 (555) 010-9999.", *ODD]
    rows = {r.doc_id: r for r in personal_data.personal_data(_docs(spark, texts)).collect()}
    base = {i: [(s.kind, texts[i][s.start:s.end]) for s in r.spans if s.base] for i, r in rows.items()}
    assert base[0] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255")]
    assert base[1] == [("card", "4111 1111 1111 1111")] and base[2] == [("phone", "+1 (555) 010-9999")]
    assert len(rows) == len(texts) and not any(base[i] for i in range(3, len(texts)))
    clean = personal_data.redacted(personal_data.personal_data(_docs(spark, texts))).where("doc_id = 2").first()
    assert clean.text == "é [phone]."


@pytest.mark.parametrize("every", [2, 40])
def test_other_spellings_of_personal_data_are_added(spark, every):
    # Addresses and numbers are made up for this test.
    texts = []
    for i in range(600):
        other = i % every == 0
        texts.append(f"Write to name{i} (at) host{i} (dot) org or call (030) 555-{i:04} today, order 2024/{i:04}/{7 * i:04} is done." if other else
                     f"Write to name{i}@host{i}.org or call +1 555 010 {i:04} today, order 2024/{i:04}/{7 * i:04} is done.")
    for row in personal_data.personal_data(_docs(spark, texts)).collect():
        got = [(s.kind, texts[row.doc_id][s.start:s.end], s.base) for s in row.spans]
        i = row.doc_id
        assert got == ([("email", f"name{i} (at) host{i} (dot) org", False), ("phone", f"(030) 555-{i:04}", False)] if i % every == 0 else
                       [("email", f"name{i}@host{i}.org", True), ("phone", f"+1 555 010 {i:04}", True)])


def test_fingerprints(spark):
    texts = ["the quick brown fox and the lazy dog of the old house", "the quick brown fox and the lazy dog of the old house", *ODD]
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(_docs(spark, texts)).collect()}
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1.0
    for i, row in rows.items():
        text, after = texts[i] or "", texts[i - 1] or ""
        cut = len(text) // 3
        assert row.edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert 0 <= row.near_edited <= 1


def test_similar_documents_equal_those_of_all_pairs(spark):
    texts = [" ".join(f"the w{i} v{i + j}" for i in range(j % 4, 40)) for j in range(0, 3)] + [
        " ".join(f"the w{i} v{i}" for i in range(n)) for n in (30, 34, 40)]
    docs = _docs(spark, texts)
    sets = {r.id: set(r.spots) for r in docs.select(fingerprints.spot_signatures(F.col("text")).alias("spots")).select(
        fingerprints.fingerprint(F.col("spots")).alias("id"), "spots").collect()}
    want = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert want and {(r.a, r.b) for r in fingerprints.similar_documents(docs).collect()} == want


def test_longest_rule_wins(spark):
    urls = ["http://a.Example.org/es/1", "http://example.org/en/12?q", "x://notexample.org/es/", "http://com/de/", "nothing", None, "http://a.net"]
    rules = spark.createDataFrame([("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/"),
                                   ("allow", "com", "/de/x"), (None, "net", "/")], "verdict string, host string, path string")
    got = url_rules.judge_urls(spark.createDataFrame([(u, "own") for u in urls], "url string, rule string"), rules)
    assert {r.url: (r.rule, r.verdict) for r in got.collect()} == {
        urls[0]: ("example.org/es/", "block"), urls[1]: ("org/", "allow"), urls[2]: ("org/", "allow"), urls[3]: ("com/de/", "block"),
        "nothing": (None, "allow"), None: (None, "allow"), urls[6]: (None, "allow")}


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a>menu one</a></li></ul></nav>"
            "<div class=ad>buy this now</div><article><h1>Head &amp; line</h1><p>First  <b>words</b>\nhere.<br><p>Last.</article>"
            "<footer>foot notes</footer></body></html>")
    pages = spark.createDataFrame([(i, p, "own") for i, p in enumerate([page, page.replace("article", "div"), "", None, "<p>", "only text"])],
                                  "page_id long, html string, text string")
    texts = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert texts[0] == "Head & line\nFirst words here.\nLast."
    assert [texts[i] for i in (2, 3, 4)] == ["", "", ""] and texts[5] == "only text"


@pytest.mark.parametrize("main", ["article", "main", "div"])
@pytest.mark.parametrize("body, wrapper", [("", "page"), ("has-sidebar", "x"), ("", "with-sidebar comments-open"), ("ads", "site banner")])
def test_names_around_the_whole_page_keep_its_text(spark, main, body, wrapper):
    text = " ".join(f"word{i}" for i in range(60))
    page = (f"<body class='{body}'><a>skip</a><div id='{wrapper}'><nav>menu one</nav><{main}><p>{text}</p></{main}>"
            "<div class='sidebar'>other things</div></div><footer>foot</footer></body>")
    weights = html_text.learn_weights(spark.createDataFrame([(page,)], "html string"))
    assert html_text.main_text(page, weights).split("\n")[-1].endswith(text)
    assert "other" not in html_text.main_text(page, weights)


def test_learned_counts_outweigh_the_start_value_of_a_name(spark):
    text = " ".join(f"word{i}" for i in range(60))
    page = f"<body><article><div class='social'>{text}</div></article><div class='share'>{text}</div></body>"
    weights = html_text.learn_weights(spark.createDataFrame([(page,)] * 50, "html string"))
    assert weights[".social"] > 0 > html_text.START >= weights[".share"] and weights[".ads"] == html_text.START
    assert html_text.main_text(page, weights) == text


@pytest.fixture(scope="module")
def learned(spark):
    """Weights from pages made up for the tests."""
    text = " ".join(f"word{i}" for i in range(60))
    page = f"<body><nav>menu one two</nav><article><p>{text}</p></article><div class='promo'>{text}</div><footer>foot</footer></body>"
    return html_text.learn_weights(spark.createDataFrame([(page,)] * 20, "html string"))


def _words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.mark.parametrize("main", ["article", "main", "div"])
@pytest.mark.parametrize("before, after", [(20, 90), (90, 20)])
@pytest.mark.parametrize("box", ["div class='newsletter'", "aside", "div class=advert"])
def test_an_unwanted_block_does_not_cut_an_article(learned, main, before, after, box):
    tag = box.split()[0]
    page = (f"<body><nav>menu one</nav><{main}><h1>The heading</h1><p>{_words('a', before)}</p><{box}><p>{_words('buy', 30)}</p></{tag}>"
            f"<p>{_words('b', after)}</p></{main}><footer>foot notes</footer></body>")
    assert html_text.main_text(page, learned) == f"The heading\n{_words('a', before)}\n{_words('b', after)}"


@pytest.mark.parametrize("main", ["article", "main", "div"])
def test_a_form_around_the_whole_page_keeps_its_text(learned, main):
    page = (f"<body><form id=f><nav>menu one</nav><{main}><p>{_words('a', 50)}</p></{main}>"
            "<footer>foot notes</footer></form></body>")
    assert html_text.main_text(page, learned) == _words("a", 50)
    assert html_text.main_text("<body><form><p>Your name</p></form></body>", learned) == ""


def test_stray_quotes_end_with_their_tag(learned):
    page = "<article><p title=\"5\" tall\">one two</p><p title='a > b' x=\"c>d\">three</p><p title = 'it'>don't \"four\"</p></article>"
    assert html_text.main_text(page, learned) == "one two\nthree\ndon't \"four\""


def test_best_region_equals_a_search_of_all_regions():
    rng = np.random.default_rng(5)
    for _ in range(300):
        scores = rng.integers(-4, 5, rng.integers(0, 14)).tolist()
        sums = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        start, end = html_text.best_region(scores)
        assert sum(scores[start:end]) == max([0, *sums])


def test_base_scores_and_blank_texts(spark):
    docs = _docs(spark, ["a b a", "b c", *ODD]).withColumn("held_out", F.col("doc_id") == 1)
    words = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + ["\n"] for r in docs.collect() if r.doc_id != 8}
    rows = {r.doc_id: r for r in language_model.text_scores(docs.where("doc_id <> 8")).collect()}
    counts = Counter(w for i, ws in words.items() if i != 1 for w in ws)
    n, kinds = sum(counts.values()), len(counts)
    for i, ws in words.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in ws))
        assert math.isfinite(rows[i].score) and rows[i].score < 0


@pytest.mark.parametrize("common_share", [language_model.COMMON_SHARE, 0.02, 2])
def test_scores_equal_a_plain_suffix_tree(spark, common_share):
    rng = np.random.default_rng(11)
    phrases = ["a b c", "a b d", "e b f", "g", "c a b c"]
    texts = [" ".join(phrases[k] for k in rng.integers(0, 5, rng.integers(1, 12))) for _ in range(80)] + ["a b new", "", "b"]
    held = {i for i in range(len(texts)) if i % 5 == 0 or i == 80}
    lines = [t.split() + ["."] for t in texts]
    counts = Counter()
    for i, line in enumerate(lines):
        if i not in held:
            for at, word in enumerate(line):
                before = [".", *line[:at]][-2:]
                counts[(), word] += 1
                counts[(before[-1],), word] += 1
                if at:
                    counts[tuple(before), word] += 1
    n = sum(c for (context, _), c in counts.items() if not context)
    kinds = sum(not context for context, _ in counts)
    own, rest = {}, {}

    def share(context, word):
        if not context:
            return (counts[(), word] + 1) / (n + kinds + 1)
        if context not in rest:
            return share(context[1:], word)
        return own[context].get(word, 0) + rest[context] * share(context[1:], word)

    for context in sorted({c for c, _ in counts if c}, key=len):
        after = {w: c for (of, w), c in counts.items() if of == context}
        total, often = sum(after.values()), {w: c for w, c in after.items() if c >= 2}
        if total < 2 or not often:
            continue
        shares = {w: (c - 0.75) / total for w, c in often.items()}
        left = 1 - sum(shares.values())
        gain = sum(c * math.log(shares[w] / share(context[1:], w)) for w, c in often.items())
        if gain + (total - sum(often.values())) * math.log(left) >= 4:
            own[context], rest[context] = shares, left
    assert {len(c) for c in rest} == {1, 2}
    docs = _docs(spark, texts).withColumn("held_out", F.col("doc_id").isin(*held))
    for part_tokens in (language_model.PART_TOKENS, 400, 60):  # also with contexts that are split among parts
        rows = language_model.text_scores(docs, common_share, part_tokens).collect()
        assert len(rows) == len(texts)
        for row in rows:
            line = lines[row.doc_id]
            want = sum(math.log10(share(tuple([".", *line[:at]][-2:]), w)) for at, w in enumerate(line))
            assert row.score == pytest.approx(want)


def test_rare_contexts_of_a_large_corpus_are_kept(spark):
    texts = ["a b c d e " * 8000, "rare pair", "rare pair", "rare pair"]
    docs = _docs(spark, texts).withColumn("held_out", F.col("doc_id") == 3)
    row = language_model.text_scores(docs).where("doc_id = 3").first()
    assert row.train_tokens > 40_000 and row.score > row.base_score + 6


def test_keys_beyond_a_table_are_not_found():
    assert language_model._find(np.array([-7, -5]), np.array([0, -5, -9])).tolist() == [-1, 1, -1]


def test_scoring_shuffles_few_bytes_a_token(spark):
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{w}" for w in draw.zipf(1.2, 1000) % 50_000) for _ in range(400)]
    docs = _docs(spark, texts).withColumn("held_out", F.col("doc_id") % 7 == 2)
    context = spark.sparkContext._jsc.sc()

    def written():
        context.listenerBus().waitUntilEmpty()
        executors = context.statusStore().executorList(False)
        return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))
    before = written()
    language_model.text_scores(docs).write.format("noop").mode("overwrite").save()
    assert 0 < written() - before < 12 * 400_000


def test_quality_is_learned_from_pairs(spark):
    good = [f"Plain words number {i} in a sentence." for i in range(40)]
    bad = [f"JUNK!! {i}### WORDS*** AGAIN%%%" for i in range(40)]
    docs = _docs(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80) if i % 4] + [(None, 1), (1, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == (i < 40) for i in range(80)) and len(scores) == 90
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).select(F.round("score", 6).alias("score")).collect()} == {0.7}


def test_quality_weights_are_those_of_all_pairs(spark):
    draw = np.random.default_rng(1)
    good = np.arange(300) % 3 > 0
    values = draw.normal(size=(300, len(quality.FEATURES))) + np.outer(good, np.linspace(-1, 1, len(quality.FEATURES)))
    rows = spark.createDataFrame([(*v, bool(g)) for v, g in zip(values.tolist(), good)], [*quality.FEATURES, "good"])
    weights, cut = quality.fit_ranking(rows)
    pairs = (values[good][:, None] - values[~good]).reshape(-1, len(quality.FEATURES)) / values.std(axis=0)
    scaled = weights * values.std(axis=0)
    slope = pairs.T @ (1 / (1 + np.exp(pairs @ scaled))) / len(pairs) - 1e-3 * scaled
    assert np.abs(slope).max() < 1e-4
    assert cut == pytest.approx(np.sort(values @ weights)[99:101].mean())


def test_all_candidates_teach_what_personal_data_is(spark):
    # Numbers are made up for this test.
    spans = spark.range(21_000).selectExpr("'number' as source", "id as row", "1 as i", "concat('+1 555 010 ', lpad(id, 5, '0')) as value", "'call ' as before")
    learned = []
    fit = personal_data.GBTClassifier.fit

    def seen(self, rows, *args):
        learned.append(rows.agg(F.sum("n")).first()[0])
        return fit(self, rows, *args)
    other = spans.selectExpr("source", "row", "i", "concat('2024/', lpad(row, 5, '0')) as value", "'order ' as before")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(personal_data.GBTClassifier, "fit", seen)
        assert personal_data._learned(spans.union(other))
    assert 0.7 * 42_000 < learned[0] < 0.8 * 42_000


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).limit(0)
    path, _ = _tokenizer("word_bpe_49k.json")
    none = [tokens.encode(docs, path), personal_data.personal_data(docs), fingerprints.edited_fingerprints(docs),
            quality.quality_scores(docs, spark.createDataFrame([], "doc_id long, quality int")),
            language_model.text_scores(docs.withColumn("held_out", F.lit(False))),
            decontamination.benchmark_passages(docs, docs.withColumnRenamed("doc_id", "item_id"))]
    assert [df.count() for df in none] == [0] * len(none)
