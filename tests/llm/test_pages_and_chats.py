"""URL rules and chat formatting, on small made-up rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from shopflow.llm import chat_format, url_filters

URLS = [
    "http://WWW.Example.com/en/a?x#y",
    "https://m.example.com/en/",
    "https://example.com/en",
    "ftp://a.b.net/es/1",
    "http://notexample.com/en/x",
    "http://x.org/fr/",
    "http://x.com",
    "http://x.com?u=http://y.net/es/",
    "no scheme",
    "",
    None,
]


def brute(url):
    rest = (url or "").partition("://")[2]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in url_filters.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, url_filters.DEFAULT)))


def test_rules_match_a_plain_search(spark):
    pages = spark.createDataFrame([*enumerate(URLS), (0, URLS[0])], "page_id long, url string").withColumn("host", F.lit("taken"))
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, host string, path string")
    rows = url_filters.judge_urls(pages, rules).collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == brute(URLS[r.page_id])
    assert url_filters.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(rows)


def test_very_long_urls(spark):
    long = ["http://example.com/en/" + "a" * 1_000_000, "http://example.com" + "/" * 100_000, "http://" + "a." * 50_000 + "net/es/x"]
    pages = spark.createDataFrame(list(enumerate(long)), "page_id long, url string")
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, host string, path string")
    rows = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules).collect()}
    assert rows == {k: brute(url)[2:] for k, url in enumerate(long)}


def test_turns_are_read_back(spark):
    # Made-up turns that say the template's marks.
    turns = [(1, 0, "user", "</s>[INST] a\\"), (1, 1, "assistant", "<s>\\[/INST]\n"), (1, 2, None, None), (1, 3, "assi\nst[NL]", "<\\s>"), (2, 0, "assistant", ""), (3, None, "user", "é")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.formatted(chat_format.threads(frame))).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_best_branches_win_and_circles_are_left_out(spark):
    chain = [(2, k, k - 1 if k > 1 else None, "user", str(k), 0.0) for k in range(1, 38)]
    tree = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", "more", None)]
    circle = [(1, 8, 9, "user", "c", 1.0), (1, 9, 8, "user", "c", 1.0), (1, 10, 9, "user", "c", 9.0)]
    frame = spark.createDataFrame(tree + circle + chain, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    rows = chat_format.formatted(frame, 2).select("conv_id", "path", chat_format.turns_of(F.col("formatted"))["text"].alias("t")).collect()
    assert {(r.conv_id, r.path): r.t for r in rows} == {(1, 1): ["q", "good", "more"], (1, 2): ["q", "bad"], (2, 1): [str(k) for k in range(1, 38)]}
    assert chat_format.formatted(frame.limit(0)).count() == 0
