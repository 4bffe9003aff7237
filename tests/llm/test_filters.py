"""Quality rules, languages, URL reputation."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from mergewatch.llm import language, quality, url_reputation


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def odd_texts():
    choose = random.Random(8)
    words = ["the", "of", "#x", "é", "a|b", "\n", "\u00a0", "\x0b", "to\n", "🙂"]
    texts = [" ".join(choose.choices(words[: choose.randint(1, 10)], k=choose.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "\n\n", "a " * 7, "a " * 8, "a " * 9, "x\ny\nx\nx ", "one two three four five six seven eight " * 3, *texts]


def test_counts_equal_a_plain_version(spark):
    texts = odd_texts()
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality.judged(F.col("text")).alias("f")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        c = row.f.counts
        found = (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words)
        assert found == plain_counts(row.text), repr(row.text)[:80]
        assert row.f.base_failed == (c.n_words < 20 or 100 * c.n_repeat_words > 30 * c.n_words)
        assert not (row.f.kept and row.f.base_failed)


def test_prose_passes_and_junk_does_not(spark):
    # Made-up texts.
    prose = "It was late when the last of the boats came in, and nobody on the quay had seen the storm that followed it home."
    texts = {"good": prose, "symbols": prose.replace(" ", " ** "), "no sentence": "alpha beta gamma delta " * 2 + "k l m n o p q r s t u v w"}
    table = spark.createDataFrame([*texts.items()], "n_words string, text string")
    assert [r.n_words for r in quality.keep_good(table).collect()] == ["good"]
    plan = quality.keep_good(table)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


# Made-up sentences.
SENTENCES = {
    "en": "the house and the garden were quiet when she came back with some bread for their dinner",
    "de": "das Haus und der Garten waren still als sie mit etwas Brot für das Abendessen zurück kam",
    "fr": "la maison et le jardin étaient calmes quand elle revint avec un peu de pain pour leur dîner",
}


def test_languages_of_held_out_texts(spark):
    choose = random.Random(9)
    rows = []
    for i in range(300):
        lang = choose.choice(list(SENTENCES))
        rows.append((i, " ".join(choose.choices(SENTENCES[lang].split(), k=12)), lang, "x"))
    rows += [(1000, None, "en", "x"), (1001, "123 !", "de", "x"), (1002, "the and with", None, "x"), (1003, "le jardin " * 9000, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = {r.doc_id: r for r in language.identify(table).collect()}
    assert len(found) == len(rows)
    held = [r for r in rows[:300] if found[r[0]].held_out]
    assert 30 < len(held) < 90
    assert sum(found[r[0]].lang_pred == r[2] for r in held) >= 0.97 * len(held)
    assert [(found[i].lang_pred, found[i].score) for i in (1000, 1001)] == [("und", 0.0)] * 2
    assert (found[1002].lang_pred, found[1003].lang_pred) == ("en", "fr")
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language.keep_identified(table)
    assert kept.columns == table.columns and kept.count() == len(rows) - 2


def test_texts_in_no_learned_language_go(spark):
    choose = random.Random(10)
    rows = [(" ".join(choose.choices(SENTENCES[lang].split(), k=12)), lang) for lang in ("en", "de") for _ in range(150)]
    others = ["это был поздний вечер когда последняя лодка вошла в гавань", "日本語のテキストです。", "zzxq vvkj xxqz"]
    table = spark.createDataFrame([*rows, *((text, None) for text in others)], "text string, lang string").withColumn("doc_id", F.monotonically_increasing_id())
    assert {r.text for r in language.keep_identified(table).collect()} == {text for text, _ in rows}


def test_scores_equal_a_plain_naive_bayes(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(SENTENCES.items())]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ("de", "en", "fr")
    text = "the garten et jardin"
    posterior = {}
    for lang in model.languages:
        counts = language.ngram_counts(SENTENCES[lang]) + 1
        posterior[lang] = sum(n * math.log(c / counts.sum()) for n, c in zip(language.ngram_counts(text), counts, strict=True) if n)
    best = max(posterior, key=posterior.get)
    share = 1 / sum(math.exp(value - posterior[best]) for value in posterior.values())
    found = language.predict(text, model)
    assert found[0] == best and found[1] == pytest.approx(share)


def test_ngrams_across_chunks_count(monkeypatch):
    text = "Stra\u00dfe nach S\u00fcden " * 20
    whole = language.ngram_counts(text)
    assert whole.sum() == 3 * len(text) - 3
    for size in (1, 2, 7, 100):
        monkeypatch.setattr(language, "CHUNK", size)
        assert (language.ngram_counts(text) == whole).all()


def test_languages_without_labels(spark):
    table = spark.createDataFrame([(1, "word", None), (2, "12", None), (3, None, None)], "doc_id int, text string, lang string")
    assert {r.lang_pred for r in language.identify(table).collect()} == {"und"}
    assert [r.doc_id for r in language.keep_identified(table).collect()] == [1]
    assert language.keep_identified(table.limit(0)).count() == 0


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("http://Blog.Example.COM/en/a?x=/fr/", "blog.example.com", "/en/a", "example.com/en/", "block"),
        ("http://www.example.com/en/a#b", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://a.net/fr/1", "a.net", "/fr/1", "net/fr/", "block"),
        ("https://a.net/FR/1", "a.net", "/FR/1", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("x://a.com?u=http://b.net/fr/", "a.com", "", None, "allow"),
        ("a.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://ÉTÉ.com/\nx", "ÉtÉ.com", "/\nx", "com/", "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, None)], "page_id int, url string, bad int")
    assert url_reputation.judge(pages).select("host", "path", "rule", "verdict").first() == (host, path, rule, verdict)


def test_hosts_are_judged_by_outcomes_and_relatives(spark):
    def pages(host, good, bad, unknown=1):
        return [(f"http://{host}/{i}", v) for i, v in enumerate([0] * good + [1] * bad + [None] * unknown)]

    rows = pages("spam.bad.org", 2, 60) + pages("new.bad.org", 0, 0) + pages("one.fine.org", 0, 1)
    for i in range(30):
        rows += pages(f"h{i}.site{i}.org", 20, 1)
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, bad int")
    found = {r.host: r for r in url_reputation.judge(table).collect()}
    assert found["spam.bad.org"].verdict == "block"
    assert found["one.fine.org"].verdict == "allow"  # one bad page is not enough
    assert found["h3.site3.org"].verdict == "allow"
    assert found["new.bad.org"].bad_share > 2 * found["h3.site3.org"].bad_share  # its domain is known
    assert url_reputation.judge(table).count() == len(rows)
    assert url_reputation.judge(table.limit(0)).count() == 0


def test_registered_domains(spark):
    hosts = spark.createDataFrame([(h,) for h in ("a.b.example.com", "www.shop.co.uk:80", "localhost", "")], "host string")
    rows = {r.host: (r.domain, r.suffix) for r in url_reputation.with_domains(hosts).collect()}
    assert rows == {
        "a.b.example.com": ("example.com", "com"),
        "www.shop.co.uk:80": ("shop.co.uk", "co.uk"),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }


def test_registered_domains_by_a_list_of_suffixes(spark, tmp_path):
    rules = tmp_path / "suffixes.dat"  # made up for the test, in the public list's format
    rules.write_text("// names\n\ncom\nuk\nco.uk  a remark\n*.ck\n!www.ck\nck\nA.Host.Com\n*.host.com\n")
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "www.shop.co.uk:80": ("shop.co.uk", "co.uk"),
        "x.shop.any.ck": ("shop.any.ck", "any.ck"),
        "x.www.ck": ("www.ck", "ck"),  # exempt
        "ck": ("ck", "ck"),
        "m.n.a.host.com": ("n.a.host.com", "a.host.com"),
        "unlisted.zone": ("unlisted.zone", "zone"),
        "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    suffixes = url_reputation.read_suffixes(spark, str(rules))
    assert {r.host: (r.domain, r.suffix) for r in url_reputation.with_domains(hosts, suffixes).collect()} == expected
    pages = spark.createDataFrame([(i, f"http://{h}/", i % 2) for i, h in enumerate(expected)], "page_id int, url string, bad int")
    assert url_reputation.judge(pages, suffixes=suffixes).count() == len(expected)
    assert url_reputation.judge(pages.limit(0), suffixes=suffixes).count() == 0
