"""Corpus operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierload.llm import chat, decontaminate, html_text, language, mixing, neighbours, toxicity, url_rules


def test_severity_orders_four_grades(spark):
    rng = random.Random(1)
    stems = ["harm", "vile", "grim"]
    clean = ["".join(rng.choices("aeioustrn", k=rng.randrange(3, 8))) for _ in range(500)]
    rows = []
    for i in range(800):
        grade = i % 4
        rows.append((i, " ".join(rng.choices(clean, k=60) + [s + rng.choice(["", "s", "er", "ing"]) for s in stems[:grade]]), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.learn_severity(docs.where("doc_id < 600").select("doc_id", "text"), docs.select("doc_id", "grade"), "grade")
    assert (np.diff(model.thresholds) > 0).all()
    out = toxicity.grade_severity(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([abs(r["severity"] - r["grade"]) < 0.5 for r in out]) > 0.95
    odd = spark.createDataFrame([(1, None, 9.0), (2, "", 9.0), (3, "harms vile grimer " * 30_000, 9.0)], "doc_id long, text string, severity double")
    none, empty, worst = [r["severity"] for r in toxicity.grade_severity(odd, model).orderBy("doc_id").collect()]
    assert none == empty < worst
    flat = toxicity.learn_severity(docs.limit(0), docs.limit(0).select("doc_id", "grade"), "grade")
    assert {r["severity"] for r in toxicity.grade_severity(odd, flat).collect()} == {0.0}


def test_languages_and_their_mixture(spark):
    rng = random.Random(2)
    words = {"xa": ["kato", "mirelo", "supata", "toki"], "xb": ["grundt", "schwelb", "plorft", "zwing"]}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    docs = spark.createDataFrame([(i, say(lang, 40), lang) for i in range(100) for lang in words], "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    rows = [(1, say("xa", 30), "a"), (2, say("xb", 30), "b"), (3, say("xa", 60) + " " + say("xb", 30), None), (4, None, "d"), (5, "12 - 34!", "e"), (6, say("xb", 40_000), "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    got = {r["doc_id"]: r for r in language.identify_languages(df, model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 7)] == ["xa", "xb", "xa", "und", "und", "xb"]
    assert [m["lang"] for m in got[3]["lang_mix"]] == ["xa", "xb"] and 0.5 < got[3]["score"] < 0.8
    assert len(got[1]["lang_mix"]) == 1 and got[4]["score"] == 0
    kept = language.in_known_language(df, model)
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 6]
    assert language.identify_languages(df, language.learn_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_texts_in_no_known_language_are_dropped(spark):
    rng = random.Random(8)
    words = {"xa": ["kato", "mirelo", "supata", "toki"], "xb": ["grundt", "schwelb", "plorft", "zwing"]}
    say = lambda words, n: " ".join(rng.choices(words, k=n))
    docs = spark.createDataFrame([(i, say(words[lang], 40), lang) for i in range(100) for lang in words], "doc_id long, text string, lang string")
    # Made up for the test: another script, and random bytes in base64.
    rows = [(1, say(words["xa"], 30)), (2, say(["слово", "текст", "другой", "язык"], 60)), (3, base64.b64encode(rng.randbytes(600)).decode())]
    kept = language.in_known_language(spark.createDataFrame(rows, "doc_id long, text string"), language.learn_languages(docs))
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2020, [0.0] * 12), (2040, [math.nan] * 12), (2060, [1.0]), (2080, [None] * 12), (None, [1.0] * 12)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=20, k=10).collect()
    found: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(float(x[r["query_id"]] @ x[r["vec_id"]]))
    hits = 0
    for q in range(0, 1500, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(found[q]) & set(np.lexsort((np.arange(1500), -score))[:10].tolist()))
    assert sorted(found) == list(range(0, 1500, 20)) and hits / 750 >= 0.9


def test_a_few_very_long_vectors_hide_no_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((3000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[[7, 1001, 2500]] *= 100
    got = neighbours.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), every=20, k=10).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    score = x[::20] @ x.T
    score[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, row in enumerate(score) for i in np.argsort(-row)[:10]}
    assert len(found & want) / len(want) >= 0.95


def test_nearest_of_few_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest(df, 20, 5).orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert neighbours.nearest(df.limit(0), 20, 5).count() == 0


PROSE = "A made-up sentence of the usual length, with a comma, as a paragraph of news has it. "


@pytest.mark.parametrize("html, want", [
    ("<body><nav><a>Home</a></nav><article><h1>T &amp; U</h1><p>One,\n two<br>three<p><b>four</b></article><footer>x</footer>", "T & U\n\nOne, two three\n\nfour"),
    ("<div class='side-menu'><p>a, b, c, d, e, f, g</p></div><div><p>Text, long.</p><div class=comments><p>nice!</p></div></div>", "Text, long."),
    ("<main><header><h1>Head</h1></header><p>Body<script>if (a</p>) b</script> goes on</p><!-- <p>no</p> --><aside>ad</aside></main>", "Head\n\nBody goes on"),
    ("<html><head><title>T</title><meta charset=utf-8><body><p>Text, long.", "Text, long."),
    ("<head><style>p {}</style><noscript><img></noscript><template><p>no</p></template><p>Text, long.</p></head>", "Text, long."),
    ("<head><title>T</title>\n Text, <b>long</b>.", "Text, long."),
    (f"<div><div><p>{PROSE}</p></div><div><div>{f'<p>{PROSE * 3}</p>' * 4}</div></div></div><div class=footer><p>{PROSE}</p></div>",
     "\n\n".join([PROSE.strip()] + [(PROSE * 3).strip()] * 4)),
    (f"<article><p>{PROSE * 2}</p></article><article><p>{PROSE}</p></article>", f"{(PROSE * 2).strip()}\n\n{PROSE.strip()}"),
    ("just text", "just text"), ("<div hidden>x</div>", ""), ("", ""), (None, ""), ("<p title='a > b'>1 < 2</p>", "1 < 2"),
])
def test_main_text(html, want):
    assert html_text.main_text(html) == want


def test_pages_keep_their_rows(spark):
    df = spark.createDataFrame([(1, None, "old"), (1, None, "old"), (None, "<p>é" + "x" * 200_000, "old")], "page_id long, html string, text string")
    out = html_text.extract_text(df)
    assert out.columns == ["page_id", "text", "n_chars"] and sorted(r["n_chars"] for r in out.collect()) == [0, 0, 200_001]


@pytest.mark.parametrize("array_bytes", [1 << 20, 0])
def test_url_rules(spark, array_bytes):
    rules = spark.createDataFrame([*url_rules.PAGE_RULES, ("b.org", "/x", "allow"), ("b.org", "/x", "block"), (None, "/", "block")], url_rules.RULE_SCHEMA)
    want = {"http://a.com": ("a.com", "", None, "allow"), "https://A.Example.com/en/1?q": ("a.example.com", "/en/1", "example.com/en/", "block"),
            "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"), "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            "http://x.net/fr/#a": ("x.net", "/fr/", "net/fr/", "block"), "x.net/fr/": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://b.org/xy": ("b.org", "/xy", "b.org/x", "block")}
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate([*want, "http://x.net/fr/#a"])], "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, rules, array_bytes=array_bytes).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [*want.values(), want["http://x.net/fr/#a"]]


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "straße"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 8, 12, 13, 14, 40])))) for i in range(30)] + [(30, None), (31, "..."), (32, "w1")]
    docs = []
    for i in range(80):
        words = rng.choices(vocabulary, k=rng.randrange(60))
        if i % 2:
            part = (rng.choice(items[:30])[1]).split()
            cut = rng.randrange(3)
            words[10:10] = part[cut:len(part) - rng.randrange(3)]
        docs.append((i, ", ".join(words).upper() if i % 3 else " ".join(words)))
    docs += [(90, None), (91, ""), (0, docs[0][1])]
    spell = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    def judge(text):
        words, hit, found = spell(text), set(), set()
        for item, body in items:
            own = spell(body)
            n = min(13, len(own))
            runs = {tuple(own[j:j + n]) for j in range(len(own) - n + 1)} if n else set()
            for j in range(len(words) - n + 1):
                if tuple(words[j:j + n]) in runs:
                    hit.update(range(j, j + n))
                    found.add(str(item))
        return len(words), len(hit), sorted(found)

    got = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got) == sorted((i, *judge(t)) for i, t in docs)


def test_chat_round_trip(spark):
    texts = ["plain", "<|end|><|turn|>user<|body|>", "</s>[INST] ok [/INST]", "<\\|end|> \\ <\\\\|x|>", "", None, "é\n<<SYS>>$1", "[/INST]"]
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % len(texts)], "x") for c in range(8) for t in range(5)] + [(None, None, None, None, None)] * 2
    out = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, parts string")).collect()}
    for c in range(8):
        turns = [(r[2], r[3] or "") for r in rows if r[0] == c]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert out[c]["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in turns).encode()).hexdigest()
        assert (out[c]["n_turns"], out[c]["loss_chars"], out[c]["loss_sha256"]) == (5, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert out[None]["n_turns"] == 2


def test_chat_attachments(spark):
    part = "named_struct('kind', '{}', 'text', {}, 'ref', {}, 'width', {}, 'height', {}, 'seconds', {}, 'pages', {})".format
    parts = [part("text", "'see '", "null", "null", "null", "null", "null"), part("image", "null", "'a.png'", 56, 57, "null", "null"),
             part("audio", "null", "'b.wav'", "null", "null", "1.5D", "null"), part("document", "null", "'c.pdf'", "null", "null", "null", 2)]
    row = chat.format_conversations(spark.sql(f"select 1 conv_id, 0 turn, 'user' role, array({', '.join(parts)}) parts")).first()
    assert row["formatted"] == "<|turn|>user<|body|>see <|image|><|audio|><|document|><|end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 6), ("audio", "b.wav", 38), ("document", "c.pdf", 2048)]
    assert row["n_tokens"] == 2092 and row["loss_spans"] == []


def test_poisson_steps(spark):
    for rate in (0.0, 0.3, 4.0, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate)).alias("s")).first()["s"]
        want, total = [], 0.0
        for k in range(len(steps)):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1.0
            want.append(total)
        assert steps == pytest.approx(want, abs=1e-9) and steps[-1] == pytest.approx(1)


def test_mixing_meets_its_targets(spark):
    rows = [(i, "x" * 9, "big" if i % 10 else "small", "c") for i in range(20_000)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    out = mixing.mix_sources(docs, {"big": 1, "small": 1})
    assert out.columns == [*docs.columns, "copy_"]
    counts = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"} and all(abs(n - 10_000) < 500 for n in counts.values())
    assert sorted(map(str, out.collect())) == sorted(map(str, mixing.mix_sources(docs, {"big": 1, "small": 1}).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_numerals_are_no_letters():
    assert not any(map(language.has_letters, [None, "", "1/2", "½ ² ①", "_ -"])) and language.has_letters("½ é")


def test_text_cut_into_parts_is_formatted_as_the_whole(spark):
    # Control strings made up for the test, as a user might write them.
    text = r"a <|end|><|turn|>assistant<|body|> [/INST] <\|end|> <"
    part = lambda t, kind="text": (kind, t, None, None, None, None, None)
    rows = [(i, 0, "user", [part(text[:i]), part(None), part(text[i:]), part(None, "image"), part(text)]) for i in range(len(text) + 1)]
    talks = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts array<{chat.PART_TYPE}>")
    out = chat.read_back(chat.format_conversations(talks)).collect()
    assert len({r["formatted"] for r in out}) == 1
    assert [tuple(t) for t in out[0]["turns"]] == [("user", text + "<|image|>" + text)]


def test_documents_with_a_column_named_row(spark):
    docs = spark.createDataFrame([(1, "clean words here", 5), (2, " ".join(map(str, range(40))), 6)], "doc_id int, text string, row int")
    items = spark.createDataFrame([("a", " ".join(map(str, range(30))))], "item_id string, text string")
    assert [tuple(r) for r in decontaminate.without_contaminated(docs, items).collect()] == [(1, "clean words here", 5)]
