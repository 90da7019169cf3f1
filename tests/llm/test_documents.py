"""Operators over documents, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopflow.llm import context_tree, decontamination, jobs, near_duplicates, personal_data, quality_classifier, quality_rules, source_mixing, token_counts

WORDS = "the of and river stone walks under bright morning light over seven quiet hills with small boats".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, doc string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, a near copy, an exact repeat of a row, empty and null texts, a long one, and columns with taken names."""
    texts = [prose(k, 60 + k) for k in range(24)]
    texts += [texts[3] + " end", "", None, "word " * 30_000, "a\tb\x0bc d", "### *** $$$ " * 12]
    rows = [(k, t, "en" if k % 3 else None, "web", None, 7, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, 7, "x")], SCHEMA)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_counts_match_a_plain_count(spark, docs, folder):
    got = {r.doc_id: r for r in jobs.judge_documents(spark, folder).collect()}
    for doc_id, text in docs.select("doc_id", "text").distinct().collect():
        w, lines = words(text), (text or "").split("\n")
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {i + k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(8)}
        dup = sum(words(x) != [] and x in lines[:i] for i, x in enumerate(lines))
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), dup, len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w)) and not (r.base_failed and r.kept)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, monkeypatch):
    def fingerprint(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[i : i + 4]) for i in range(max(len(w) - 3, 1))] if w else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    # Made-up fingerprints: chains of close ones around a few centres.
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 2**63, 6)]
    prints = list({b ^ sum(1 << int(k) for k in rng.choice(64, n, replace=False)) for b in base for n in range(7) for _ in range(25)})
    parent = dict(zip(prints, prints, strict=True))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= 4:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    groups = lambda of: {frozenset(p for p in prints if of(p) == r) for r in map(of, prints)}
    for blocks in (None, 10):
        found = dict(map(tuple, near_duplicates.components(near_duplicates.links(frame, blocks=blocks)).collect()))
        assert groups(root) == groups(lambda p: found.get(signed(p), signed(p)))

    rows = near_duplicates.near_duplicates(docs).collect()
    # Nor does it matter which keys are common enough to go to all tasks.
    monkeypatch.setattr(near_duplicates, "COMMON", 8)
    assert sorted(map(str, near_duplicates.near_duplicates(docs).collect())) == sorted(map(str, rows))
    assert len(rows) == docs.count()
    texts = dict(map(tuple, docs.select("doc_id", "text").collect()))
    assert all(int(r.fingerprint, 16) == fingerprint(texts[r.doc_id]) for r in rows)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in rows})


def test_grid_grows_with_the_fingerprints():
    blocks = [near_duplicates.blocks_for(n) for n in (0, 10**6, 10**9, 10**12)]
    assert blocks[0] == blocks[1] == 8 and blocks == sorted(blocks) and blocks[2] < blocks[3] < 32


def test_personal_data(spark, folder):
    # Made-up addresses and numbers.
    text = "mail a.b@x.example.com or +1 (555) 555-0100, card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.255 not 10.0.0.256"
    kinds = [(k, text[a:b]) for k, a, b, _ in personal_data.spans(text)]
    assert kinds == [("email", "a.b@x.example.com"), ("phone", "+1 (555) 555-0100"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert personal_data.redact("é me@x.org!") == "é <EMAIL>!"
    assert [s[0] for s in personal_data.spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert personal_data.spans("GB82 WEST 1234 5698 7654 33") == []
    accounts = ("ES91 2100 0418 4502 0005 1332", "BE68539007547034", "AT61 1904 3002 3457 3201", "GB82 WEST 1234 5698 7654 32")
    for account in accounts:
        for before, after in (("", " BIC CAIXESBB"), ("REF AB12 3456 ", " 2024 EUR"), ("", " " + accounts[0])):
            text = f"IBAN {before}{account}{after}"
            assert [text[a:b] for k, a, b, _ in personal_data.spans(text) if k == "iban"] == [account, *[x for x in accounts if x in after]]
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    for odd in ("@", "a@b", "a@b.c@d.e", "a@@b.c", "x@y.z.@q.r", "a@b..c d@e.f"):
        assert list(personal_data._emails(odd)) == [m.span() for m in re.finditer(pattern, odd)]
    rows = jobs.find_personal_data(spark, folder).collect()
    assert {(r.n_email, r.n_card, r.base_sha256, r.spans) for r in rows} == {(0, 0, hashlib.sha256(b"").hexdigest(), "")}


def test_benchmark_passages_survive_edits(spark, docs, monkeypatch):
    item, other = prose(100, 40), prose(200, 40)
    edited = item.replace("river", "rivers", 2).upper()
    rows = [(1, f"{prose(1, 50)}\n{item} {prose(2, 50)}"), (2, prose(3, 50) + " " + edited.replace(" ", "\n ")), (3, prose(4, 400)), (4, None), (5, "")]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "tiny")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_passages(given, bench).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 0
    with monkeypatch.context() as patch:
        patch.setattr(decontamination, "BLOCK_BYTES", 10)
        assert len(decontamination.in_blocks(bench)) > 1
        assert {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_passages(given, bench).collect()} == found
    assert {r.doc_id for r in decontamination.without_benchmark(given, bench).collect()} == {3, 4, 5}
    assert decontamination.without_benchmark(docs, bench.limit(0)).count() == docs.count()


def test_benchmark_search_equals_comparing_everything():
    def fewest_edits(window, text):
        row = [0] * (len(text) + 1)
        for byte in window:
            after = [row[0] + 1]
            for k, other in enumerate(text):
                after.append(min(row[k] + (byte != other), row[k + 1] + 1, after[k] + 1))
            row = after
        return min(row)

    pick = random.Random(5)
    items = [(k, prose(900 + k, n)) for k, n in enumerate((3, 6, 12, 40))]
    texts = [b"", b"river"]
    for _, item in items:
        for share in (0.02, 0.06, 0.09, 0.1, 0.12, 0.2):
            changed = list(item)
            for _ in range(int(len(item) * share)):
                at = pick.randrange(len(changed))
                changed[at : at + 1] = pick.choice(("", "q", changed[at] + "z"))
            texts += [decontamination.normal("".join(changed)), decontamination.normal(prose(pick.randrange(99), 9) + " " + "".join(changed))]
    index = decontamination.Index.of(items)
    expected = []
    for text in texts:
        close = {}
        for item, window, most in zip(index.items, index.windows, index.edits.tolist(), strict=True):
            if (edits := fewest_edits(window, text)) <= most:
                close.setdefault(item, []).append(edits)
        expected.append({k: sorted(v) for k, v in close.items()})
    assert [{k: sorted(v) for k, v in x.items()} for x in decontamination._search(index, texts)] == expected
    assert 0 < sum(map(bool, expected)) < len(texts)


def test_benchmark_search_finds_evenly_spread_edits():
    # As many edits as allowed, as far apart as they can be: no match shares fewer grams.
    for size in (60, 100, 150):
        item = decontamination.normal(prose(950, 40))[:size].decode().replace(" ", "_")
        index = decontamination.Index.of([(1, item)])
        most = int(index.edits[0])
        places = {decontamination.Q + k * (decontamination.Q + 1) for k in range(most)}
        changed = "".join("#" if k in places else c for k, c in enumerate(item))
        assert most in decontamination._search(index, [changed.encode()])[0].get(1, [])  # the whole item


def test_benchmark_search_finds_excerpts():
    for n in (25, 40, 90):
        item = decontamination.normal(prose(960 + n, n))
        index, size = decontamination.Index.of([(1, item.decode())]), decontamination.WINDOW * 3 // 4
        texts = [b"## " + item[k : k + size] + b" ##" for k in range(len(item) - size + 1)]
        assert len(texts) > 1 and all(x[1].count(0) for x in decontamination._search(index, texts))


def test_copies_follow_the_weights(spark, docs):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"), F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"))
    mix = source_mixing.mix_sources(rows, {"big": 1, "small": 3})
    n = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    assert abs(n["small"] / 22_500 - 1) < 0.03 and abs(n["big"] / 7_500 - 1) < 0.05
    per = mix.where("source = 'small'").groupBy("doc_id").count().groupBy("count").count().collect()
    for k, seen in map(tuple, per):
        expected = 10_000 * math.exp(-2.25) * 2.25**k / math.factorial(k)
        assert abs(seen - expected) < 5 * math.sqrt(expected) + 5
    assert sorted(map(tuple, mix.collect())) == sorted(map(tuple, source_mixing.mix_sources(rows, {"big": 1, "small": 3}).collect()))
    # A source without text is kept once, or not at all if the weights leave it out.
    bare = rows.union(spark.range(30_000, 31_000).select("id", F.lit(""), F.lit("bare")))
    copies = lambda mix: mix.where("source = 'bare'").groupBy("doc_id").count().groupBy("count").count().collect()
    assert list(map(tuple, copies(source_mixing.mix_sources(bare)))) == [(1, 1000)]
    assert copies(source_mixing.mix_sources(bare, {"big": 1, "small": 3})) == []
    assert source_mixing.mix_sources(docs).columns == [*docs.columns, "copy_number"]
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_scores_match_plain_counts(spark, docs, folder, monkeypatch):
    monkeypatch.setattr(context_tree, "COMMON", 8)  # so that most words are joined
    rows = jobs.score_documents(spark, folder).collect()
    given = [(r.doc_id, r.text) for r in docs.select("doc_id", "text", F.crc32(F.col("doc_id").cast("string")).alias("c")).where("coalesce(c % 7, 0) <> 2").collect()]
    tokens = lambda t: [*words((t or "").lower()), "\n"]
    count = Counter(w for _, t in given for w in tokens(t))
    n, v = sum(count.values()), len(count)
    texts = dict(map(tuple, docs.select("doc_id", "text").collect()))
    assert len(rows) == docs.count() and {r.train_tokens for r in rows} == {n}
    for r in rows:
        w = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(w), sum(x in count for x in w))
        assert math.isclose(r.base_score, sum(math.log10((count[x] + 1) / (n + v + 1)) for x in w), rel_tol=1e-9)
    # Chances sum to one, also with bytes never seen after these, and known prose costs less than noise.
    after = spark.createDataFrame([(int.from_bytes(b"the ", "big") << 8 | b, 0, 0) for b in range(256)], "gram long, n long, total long")
    grams = context_tree.gram_counts(docs, F.lit(True)).union(after).groupBy("gram").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    bits = context_tree.gram_bits(grams).join(after.select("gram"), "gram").select("bits").toArrow()["bits"].to_numpy()
    assert len(bits) == 256 and math.isclose(float(np.sum(2**-bits)), 1, rel_tol=1e-9)
    cost = {r.doc_id: r.bits_per_byte for r in rows}
    assert cost[5] < 3 < cost[28]


@pytest.mark.parametrize("common", [1, 1000, 1 << 22])
def test_context_tree_equals_plain_weighting(spark, monkeypatch, common):
    """Every context keeps counts of its own, however many there are, whether its grams are joined or sent along."""
    monkeypatch.setattr(context_tree, "COMMON_GRAMS", common)
    pick = random.Random(3)
    # Made-up noise has many contexts; the last texts are not learned from.
    texts = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20_000)), prose(1, 300), prose(2, 50), "QUIET hills #!?", "", "".join(pick.choices("abcdxyz", k=300))]
    depth = context_tree.DEPTH
    steps = lambda t: [(data[i : i + depth], data[i + depth]) for data in [b"\n" * depth + t.lower().encode() + b"\n"] for i in range(len(data) - depth)]
    path = lambda byte: [(1 << k | byte >> 8 - k, byte >> 7 - k & 1) for k in range(8)]
    counts = [{} for _ in range(depth + 1)]
    for context, byte in (x for t in texts[:3] for x in steps(t)):
        for node, bit in path(byte):
            for d in range(depth + 1):
                counts[d].setdefault((context[depth - d :], node), [0, 0])[bit] += 1
    trust, below = [{} for _ in counts], {}
    for d in range(depth, -1, -1):
        above = Counter()
        for (context, node), (a, b) in counts[d].items():
            own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
            gap = max(min(below[context, node] - own, 500), -500) if d < depth else -math.inf
            trust[d][context, node] = 1 / (1 + math.exp(gap))
            above[context[1:], node] += own + (math.log1p(math.exp(gap)) - math.log(2) if d < depth else 0)
        below = above

    def bits(context, byte):
        total = 0
        for node, bit in path(byte):
            chance = None
            for d in range(depth, -1, -1):
                at = context[depth - d :], node
                if at in counts[d]:
                    a, b = counts[d][at]
                    own = (b + 0.5) / (a + b + 1)
                    chance = own if chance is None else trust[d][at] * own + (1 - trust[d][at]) * chance
            chance = 0.5 if chance is None else chance
            total -= math.log2(chance if bit else 1 - chance)
        return total

    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.bits_per_byte for r in context_tree.score(given, F.col("doc_id") < 3).collect()}
    for k, t in enumerate(texts):
        each = [bits(*x) for x in steps(t)]
        assert math.isclose(got[k], sum(each) / len(each), rel_tol=1e-6)


def test_sections_add_up_to_whole_texts(spark):
    # Made-up texts: words and line feeds that tokens may join, accents, and long runs.
    texts = ["one\n\n\ntwo three\n", "é\nà la carte", "\n", "x" * 5000 + "\n" + " " * 5000, "", None]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    import os

    encoding, _ = token_counts.encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))
    for rule in token_counts.RULES:
        got = token_counts.tokens_by_section(given, rule).orderBy("doc_id", "section").collect()
        for k, t in enumerate(texts):
            own = [r for r in got if r.doc_id == k]
            assert "".join((t or "")[r.start : r.end] for r in own) == (t or "")
            assert math.isclose(sum(r.n_tokens for r in own), len(encoding.encode_ordinary(t or "")), abs_tol=1e-6)
    # Both ways give the same where the tokenizer can still split the text.
    for space in (" ", "\n", "\t \u3000\x85"):
        for t in (f"a{space * 1500}b", space * 1500, f"{space * 1500}!", f"x{space * 999}7{space * 2000}"):
            assert token_counts.encoded(encoding, t) == encoding.encode_ordinary(t)
    assert len(token_counts.encoded(encoding, " " * 1_000_000 + "end")) > 1
    crossing = lambda rule: token_counts.allocate(np.array([0, 3]), np.array([0, 4]), 9, rule).tolist()
    assert (crossing("first"), crossing("most")) == ([2, 0], [1, 1]) and np.allclose(crossing("share"), [7 / 6, 5 / 6])


def test_classifier_on_held_out_texts(spark):
    good = [(k, prose(k, 50), 1) for k in range(200)]
    bad = [(k, " ".join(w + "!!" for w in prose(k, 20).upper().split()), 0) for k in range(200, 300)]
    rows = spark.createDataFrame([*good, *bad, (300, None, None), (301, "", 1)], "doc_id long, text string, quality int")
    held = F.col("doc_id") % 4 == 2
    model = quality_classifier.fit(rows.drop("quality"), rows.select("doc_id", "quality"), ~held)
    scores = rows.select("quality", held.alias("held"), quality_classifier.quality(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert all((r.score >= 0.7) == bool(r.quality) for r in scores if r.held and r.quality is not None)
    none = quality_classifier.fit(rows.drop("quality"), rows.select("doc_id", "quality").limit(0), ~held)
    assert rows.select(quality_classifier.quality(F.col("text"), none).alias("s")).where("s = 0.5").count() == 302
