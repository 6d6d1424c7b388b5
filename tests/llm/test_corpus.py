"""Each corpus operation against a plain version of itself, on small tables with odd rows.

All texts, pages and lists here are made up for the tests.
"""

import hashlib
import io
import os
import random
import re
import struct
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from beaconflow.llm import (exact_copies, host_rules, line_spread, main_text, mixing, near_copies, packing,
                            quality_model, url_lists, warc)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size string, kept int"


def prose(seed, words=60):
    r = random.Random(seed)
    return " ".join(r.choice(("ka", "lo", "mi", "ne", "tu", "ra")) + r.choice(("ta", "re", "no", "shi")) + str(r.randrange(40))[:1]
                    for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 80)
    texts = [None, "", " \n\t", "one", "one two", "Eins zwei", base, base, base.upper(), base + " end", prose(2, 80) + " " + prose(2, 80),
             "ä\x1cb c\x0bd e", "long " * 9000, prose(3, 5000), "x" * 70000] + [prose(k) for k in range(10, 30)]
    return [(i, t, (None, "b", "a", "ü")[i % 4] if i % 3 else "a", "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def collected(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_equal_texts_share_the_largest_id(docs, rows):
    weak = lambda chunk: F.substring(F.md5(chunk), 1, 1).cast("binary")  # sixteen names for all chunks
    for found in (collected(exact_copies.exact_copies(docs)), collected(exact_copies.exact_copies(docs, weak))):
        for i, text, *_ in rows:
            same = [j for j, t, *_ in rows if (t or "") == (text or "")]
            assert tuple(found[i])[1:] == (max(same), len(same), i == max(same), hashlib.sha256((text or "").encode()).hexdigest())


def test_near_copies_are_connected_as_all_pairs_say(docs, rows):
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    sets = {}
    for i, text, *_ in rows:
        w = WORDS.findall((text or "").translate(lower))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {i: tuple(r)[1:] for i, r in collected(near_copies.near_copies(docs)).items()} == {
        i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_large_nodes_branch_and_tight_ones_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "NODE", 8)
    monkeypatch.setattr(near_copies, "LEVELS", 2)
    base = prose(5, 400).split()
    texts = [" ".join(base[:k] + [f"w{k}"] + base[k + 1:]) for k in range(0, 300, 6)]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_large_groups_of_distinct_near_copies_stay_in_small_nodes(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "NODE", 64)
    monkeypatch.setattr(near_copies, "LEVELS", 2)
    sizes, compare = [], near_copies.candidate_groups

    def watched(nodes, sets):
        sizes.append(nodes.groupBy("path").count().agg(F.max("count")).first()[0] or 0)
        return compare(nodes, sets)

    monkeypatch.setattr(near_copies, "candidate_groups", watched)
    base = prose(5, 300).split()
    edit = lambda words, at, name: words[:at] + [name] + words[at + 1:]
    texts = [edit(edit(base, k * 7 % 300, f"v{k}"), k * 11 % 300, f"w{k}") for k in range(500)]
    far = base  # a chain that leaves the group step by step: only neighbours are alike
    for k in range(24):
        far = edit(edit(edit(edit(far, k * 12, f"a{k}"), k * 12 + 3, f"b{k}"), k * 12 + 6, f"c{k}"), k * 12 + 9, f"d{k}")
        texts.append(far)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r["component_id"] for r in near_copies.near_copies(docs).collect()} == {0}
    assert max(sizes) <= 2 * near_copies.NODE


def test_rows_without_an_id_or_with_the_same_one_are_told_apart(spark, tmp_path):
    rows = [(k, prose(k), "a") for k in range(40)] + [(None, prose(k), "a") for k in range(40, 44)]
    rows += [(7, prose(7), "a")] * 3 + [(None, prose(41), "a"), (8, prose(50), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, "").write.parquet(path := f"{tmp_path.as_uri()}/{number}")
        docs = spark.read.parquet(path)
        if name == "near dedup":
            distinct = sorted({(i is None, i or 0, t) for i, t, _ in rows})
            assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in docs.collect()) == distinct
    assert max(Counter(r.text for r in docs.collect()).values()) <= mixing.MOST_REPEATS


def test_rules_measure_whole_texts(docs, rows):
    found = collected(host_rules.judge_documents(docs))
    for i, text, *_ in rows:
        text = text or ""
        w, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        often, covered = Counter(windows), set()
        for k, x in enumerate(windows):
            covered |= set(range(k, k + 5)) if often[x] > 1 else set()
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
        assert r.kept == (not r.base_failed)  # clean texts stay, whatever their host


def test_hosts_with_many_failures_are_held_to_stricter_limits(spark):
    some = " ".join(f"{w}{'#' if k % 7 == 0 else ''}" for k, w in enumerate(prose(7).split()))
    rows = [(k, some if k < 2 else "bad", "poor" if k else "good") for k in range(400)] + [(k, prose(k), "good") for k in range(400, 800)]
    found = collected(host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[0].kept and not found[1].kept and found[1].host_rate > 0.5 > found[0].host_rate


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 1 + i * 7 % 90 + (2000 if i % 97 == 0 else 0)), ("a", "b", "c", None)[min(3, i % 7)]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert sorted(found) == sorted(mixing.mix(docs.repartition(5)).collect())
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size) and len(r.positions) * r.size == r.taken
        assert all(0 <= p <= 1 for p in r.positions)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] and target[s] <= 2 * size[s] for s in size)
    order = mixing.training_order(docs)
    assert order.columns == docs.columns and order.count() == sum(len(r.positions) for r in found)


def test_targets_follow_the_weights_and_small_sources_meet_them(spark):
    r = random.Random(8)
    rows = [(i, "w " * r.randrange(40, 900), source) for i, source in enumerate("a" * 10 + "b" * 12 + "c" * 14 + "d" * 12)]
    rows.append((99, "w " * 500, None))
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text) // 2
    weight, goal, left = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, {}, 1.5 * sum(size.values())
    while weight:  # sources above their limit get just that, and the rest is dealt again
        level = left / sum(weight.values())
        over = [s for s in weight if weight[s] * level > 2 * size[s]]
        for s in over or list(weight):
            goal[s] = 2.0 * size[s] if over else weight.pop(s) * level
            left -= goal[s]
            weight.pop(s, None)
    taken = Counter()
    for row in mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[row["source"]] += row["taken"]
        assert row["target"] == pytest.approx(goal[row["source"]]) and row["taken"] in (0, row["size"], 2 * row["size"])
    assert all(abs(taken[s] - goal[s]) < 0.01 * goal[s] for s in "abcd")


@pytest.mark.parametrize("weight, slope", [(5.0, -5.0), (2.0, 2.0), (1.0, 0.0)])
def test_times_invert_the_integral_of_the_weight(spark, weight, slope):
    shares = spark.createDataFrame([(k / 20, weight, slope) for k in range(21)], "share double, weight double, slope double")
    for r in shares.withColumn("t", mixing.time_of(F.col("share"))).collect():
        assert weight * r.t + slope * (r.t**2 - r.t) / 2 == pytest.approx(weight * r.share, abs=1e-9)


def test_packed_pieces_give_back_every_token(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces, filled = Tokenizer.from_file(path), {}, {}
    for r in packing.pack(docs, path).collect():
        pieces[r.doc_id, r.piece] = r
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for k, start in enumerate(range(0, len(ids), 2048)):
            own, r = ids[start:start + 2048], pieces.pop((i, k))
            assert (r.start, r.length, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
    assert not pieces
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048


def test_the_fullest_combination_is_found():
    r = random.Random(4)
    for _ in range(200):
        lengths = [r.randrange(1, 30) for _ in range(9)]
        available = np.bincount(lengths, minlength=31)
        sums = {max(lengths)}
        rest = sorted(lengths)[:-1]
        for n in rest:
            sums |= {s + n for s in sums if s + n <= 30}
        chosen = packing.fullest_combination(available, 30)
        assert sum(n * k for n, k in chosen) == max(sums) and all(k <= available[n] for n, k in chosen)


def test_lines_of_many_sites_stay_once(spark):
    rows = [(k, f"own {k}\n All rights \n\nsome {k % 3}", f"s{k % 10}") for k in range(30)] + [(40, None, "s1"), (41, "", None)]
    found = collected(line_spread.remove_common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[0].text == "own 0\n All rights \n\nsome 0" and found[40].text is None and found[41].text == ""
    assert found[7].text == "own 7\n" and found[7].n_removed == 2  # ten sites carry either line


def test_line_removal_against_a_plain_version(spark):
    r = random.Random(8)
    pool = [f"line {k}" for k in range(60)] + [prose(k, 55) for k in range(20)] + ["", "  ", "line 1 "]
    rows = [(k, "\n".join(r.choice(pool[: r.choice([10, 83])]) for _ in range(r.randrange(12))), r.choice([None, *"abcdefghijklm"]))
            for k in range(150)]
    sites, first = defaultdict(set), {}
    for doc, text, site in rows:
        for line in filter(None, (part.strip(" ") for part in text.split("\n"))):
            sites[line] |= {site} - {None}
            first.setdefault(line, doc)
    common = {line for line, found in sites.items() if len(found) >= (2 if len(line.split()) > 50 else 8)}
    found = collected(line_spread.remove_common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert 0 < len(common) < len(sites) and len(found) == len(rows)
    for doc, text, _ in rows:
        lines = text.split("\n")
        kept = [line for line in lines if line.strip(" ") not in common or first[line.strip(" ")] == doc]
        assert (found[doc].text, found[doc].n_lines, found[doc].n_removed) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_long_passages_are_common_from_two_sites_on(spark):
    long, short = prose(1, 51), prose(2, 50)
    rows = [(k, f"{long}\n{short}\nown {k}", f"s{k % 2}") for k in range(6)] + [(k, prose(3, 51), "s1") for k in (6, 7)]
    found = collected(line_spread.remove_common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[0].text == rows[0][1] and found[6].text == found[7].text == prose(3, 51)  # one site only
    assert all(found[k].text == f"{short}\nown {k}" for k in range(1, 6))


def test_articles_lose_what_stands_around_them():
    page = """<html><head><title>T</title><script>var t="</p><p>no";</script></head><body class="with-sidebar"><header>Site</header>
      <nav><a>Home</a></nav><div class="cookie-notice">Accept</div><article><h1>Head &amp; tail</h1><p>First <b>bold</b>
      text<br>goes on<div class=ad>Buy</div><p>Second.</article><section id="comments"><article>Nice</article></section><footer>F</footer>"""
    assert main_text.main_text(page) == "Head & tail\n\nFirst bold text goes on\n\nSecond."
    plain = "<div><a>Menu</a></div><div>" + "word " * 40 + "</div><div>short</div><footer>F</footer>"
    assert "short" in main_text.main_text(plain)
    assert main_text.main_text("") == main_text.main_text("<p>") == main_text.main_text("<nav>x</nav>") == ""


def test_articles_without_a_mark_stay_whole():
    links = "".join(f"<li><a href=/{k}>Link {k}</a></li>" for k in range(5))
    related = "<div class=related>" + "<p>Read this too</p>" * 4 + "</div>"
    long, body = "word " * 40, ["<h1><a href=/x>Title</a></h1>", "<p>Jane</p>", "<p>May 1</p>"]
    page = f"<body><div>Site</div><ul>{links}</ul>{''.join(body)}<p>{long}</p>{related}<p>{long}</p><ul>{links}</ul><p>The end.</p>"
    found = main_text.main_text(page).split("\n\n")
    assert found[:5] == ["Title", "Jane", "May 1", long.strip(), long.strip()] and found[-1] == "The end."
    verse = [f"A short line {k}" for k in range(12)]
    assert main_text.main_text("".join(f"<p>{v}</p>" for v in verse)).split("\n\n") == verse
    assert main_text.main_text("<nav>x</nav><h1>News</h1><p>Short.</p>") == "News\n\nShort."
    assert main_text.main_text(f"<p><a href=/>Back<p>{long}<p>{long}").count("word") == 80  # the link lacks its end tag


def test_unmarked_articles_lose_plain_footers_and_lists():
    story = "<p>" + "Words of the story go on and on here. " * 4 + "</p>"
    links = "<div>" + "".join(f'<p><a href="{n}">The next story, number {n}</a></p>' for n in range(3)) + "</div>"
    page = f"<body>{links}<h1>Title</h1><div>May 3</div>{story}{links}{story}<p>The end.</p>%s<div>© 2024 Example Ltd.</div>"
    text = " ".join(re.findall(r"Words.*?(?=</p>)", story)).strip()
    for between in ("", links):
        assert main_text.main_text(page % between) == "\n\n".join(["Title", "May 3", text, text, "The end."])


@pytest.mark.parametrize("piece", ["<div ", "<div>", "<p>a", "</div>", "<a '", '<a "', "<!-", "<b><i>"])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.process_time()
    main_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10


@pytest.mark.parametrize("start", ["<body>", "", "<div>", "<b>Bold</b>", "Plain"])
def test_a_head_may_lack_its_end_tag(start):
    page = f"<html><head><meta charset=utf-8><title>T</title><link href=x>{start}<article><p>First.</p><p>Second.</p></article>"
    assert main_text.main_text(page) == "First.\n\nSecond."
    assert main_text.main_text(f"<head><title>T</title>{start}<p>{'word ' * 40}").endswith("word")


def test_archives_round_trip(spark, tmp_path):
    payloads = [None, b"", b"\r\n\r\n", b"a" * 1000, b"a" * 1000, b"b" * 999, b"b" * 999] + [prose(k, 300).encode() for k in range(40)]
    pages = spark.createDataFrame([(i, bytearray(p or b""), f"http://a.org/{i}") for i, p in enumerate(payloads)],
                                  "page_id long, payload binary, target_uri string")
    records = warc.mark_revisits(pages).withColumns(
        {"record_id": F.concat(F.lit("urn:p:"), "page_id"), "refers_to": F.concat(F.lit("urn:p:"), "refers_to")})
    archives = warc.write_archives(records, tmp_path.as_uri(), "2026-01-01T00:00:00Z").checkpoint()
    found = collected(warc.read_archives(archives), "record_id")
    for i, p in enumerate(payloads):
        r, p = found[f"urn:p:{i}"], p or b""
        assert (r.payload_bytes, r.payload_digest, r.fault) == (len(p), hashlib.sha1(p).hexdigest(), None)
        assert (r.record_type, r.refers_to) == (("revisit", "urn:p:4") if i == 3 else ("response", None))
        assert bytes(r.payload) == (b"" if i == 3 else p)


def test_equal_pages_revisit_the_last_one(spark):
    long, other, short = b"a" * 1000, b"b" * 2000, b"c" * 999
    rows = [(k, long) for k in range(50)] + [(7, long), (7, other), (60, other), (None, long), (8, short), (9, short), (70, None)]
    pages = spark.createDataFrame([(k, p and bytearray(p)) for k, p in rows], "page_id long, payload binary")
    found = Counter((r.page_id, r.payload and bytes(r.payload), r.record_type, r.refers_to) for r in warc.mark_revisits(pages).collect())
    last = {long: 49, other: 60}
    revisits = lambda k, p: k is not None and p in last and k != last[p]
    assert found == Counter((k, p, *(("revisit", last[p]) if revisits(k, p) else ("response", None))) for k, p in rows)


def test_damaged_archives_say_so():
    record = warc.format_record("response", "urn:p:1", "http://a.org", "2026-01-01T00:00:00Z", hashlib.sha1(b"x").hexdigest(), b"x")
    dictionary = zstandard.train_dictionary(2000, [prose(k).encode() for k in range(500)])
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress
    head = lambda content: struct.pack("<II", warc.DICTIONARY_FRAME, len(content)) + content
    faults = lambda data: [r["fault"] for r in warc.read_records(io.BytesIO(data))]
    good = head(dictionary.as_bytes()) + frame(record) * 3
    assert faults(good) == faults(head(zstandard.compress(dictionary.as_bytes())) + frame(record) * 3) == [None] * 3
    assert faults(b"") == [] and faults(good[:-3])[-1] and faults(b"GIF89a..")[-1] and faults(frame(record))[-1]
    assert faults(good + frame(record.replace(b"Content-Length: 1\r", b"Content-Length: 2\r")) + frame(record))[3:] != [None, None]
    assert faults(good + frame(record[:-5]) + frame(record))[4] is None


def test_lists_block_only_while_they_say_so(spark):
    changes = [("b.org", "x", 1, True), ("b.org", "x", 3, True), ("b.org", "x", 5, False), ("b.org", "x", 8, True),
               ("A.b.org", "y", 2, True), (None, "x", 1, True), ("c.org", "x", None, True), ("d.org", "x", 2, False)]
    urls = ["http://b.org/", "https://u@A.B.org.:80/x", "http://ab.org", "c.org", None, "http://d.org"]
    captures = [(k * 10 + t, u, t) for k, u in enumerate(urls) for t in range(10)] + [(99, urls[0], None)]
    day = lambda c: F.timestamp_seconds(F.col(c) * 86400)
    found = collected(url_lists.filter_captures(
        spark.createDataFrame(captures, "capture_id long, url string, t int").withColumn("fetched_at", day("t")),
        spark.createDataFrame(changes, "domain string, category string, t int, listed boolean").withColumn("changed_at", day("t"))),
        "capture_id")
    assert len(found) == len(captures)
    assert [t for t in range(10) if found[t].blocked] == [1, 2, 3, 4, 8, 9]
    assert [found[10 + t].categories for t in (0, 1, 2, 6, 8)] == [[], ["x"], ["x", "y"], ["y"], ["x", "y"]]
    assert not any(r.blocked for i, r in found.items() if i >= 20)


def test_scores_tell_held_out_texts_apart(spark):
    good = lambda k: (k, prose(k).capitalize() + ". " + prose(k + 5000) + ".", 1)
    bad = lambda k: (k, " ".join(w + "%%%" for w in prose(k).split()), 0)
    rows = [(bad if k % 4 == 0 else good)(k) for k in range(400)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    found = collected(quality_model.score_texts(docs, model))
    assert all((found[k].score >= 0.5) == bool(label) for k, _, label in rows[200:400])
    assert found[900].score == found[901].score and 0 <= found[900].score <= 1


def test_pairwise_interactions_equal_their_sum():
    r = np.random.default_rng(3)
    model = quality_model.FactorisationMachine(0.1, r.normal(size=9), r.normal(size=(9, 4)))
    index, value = np.array([1, 4, 7]), np.array([0.5, 2.0, -1.0])
    pairs = sum(model.factors[index[a]] @ model.factors[index[b]] * value[a] * value[b] for a in range(3) for b in range(a))
    assert model.score(index, value) == pytest.approx(1 / (1 + np.exp(-(0.1 + model.linear[index] @ value + pairs))))


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    for operation in (exact_copies.exact_copies, near_copies.near_copies, host_rules.judge_documents, mixing.mix,
                      mixing.training_order, packing.pack, line_spread.remove_common_lines):
        assert operation(docs).count() == 0, operation
    model = quality_model.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_model.score_texts(docs, model).count() == 0
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
