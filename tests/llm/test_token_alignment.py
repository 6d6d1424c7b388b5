"""Token alignment against a plain version that compares every pair of tokens. All texts are made up for the tests."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from beaconflow.llm import jobs, token_alignment

TEXTS = [None, "", " ", "a", "Nice  spaces \n and\ttabs ", "<|endoftext|> and </s> <unk> in a text", "naïve café 日本語 ① ａ 🙂",
         "no break space here", "x" * 3000, "the cat " * 2000, "\x00 zero\x1c sep", "ﬁne ﬁgures", "the cat", "the cat"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    letters = "abcdefghij  \n.,'éß中1"
    return TEXTS + ["".join(r.choice(letters) for _ in range(r.randrange(200))) for _ in range(60)]


def plain_tokens(texts):
    """Ids and spelled bytes of both tokenizers for each text, tokenised whole."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spelling = {c: bytes([b]) for b in range(128) for c in [ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(b))[0][0]]}
    for char in map(chr, range(128, 2048)):  # two bytes each, of which the first and second are spelled one by one
        for c, b in zip(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(char)[0][0], char.encode()):
            spelling[c] = bytes([b])
    for char in ("ࠀ", "က", "ဂ", "中", "🙂", *(chr(n << 12 | 0x800) for n in range(16) if n != 13)):
        for c, b in zip(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(char)[0][0], char.encode()):
            spelling[c] = bytes([b])
    for text in texts:
        if not text:
            yield [], []
            continue
        a = [(i, b"".join(spelling[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text) for p in [second.id_to_piece(i)]]
        whole = (" " + text).encode()
        yield (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])


def spans(tokens):
    at, out = 0, []
    for i, spelled in tokens:
        out.append((i, at, at + len(spelled)))
        at += len(spelled)
    return out


def test_reports_agree_with_all_pairs(spark, texts, tmp_path):
    rows = [(i, t, 7, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, links int, row string").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.align_tokenizers(spark, str(tmp_path)).collect()}

    links, digests = [], []
    for a, b in plain_tokens(texts):
        a, b = spans(a), spans(b)
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        ends, groups = sorted({e for *_, e in a} & {f for *_, f in b}), []
        for low, high in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if low <= s < high) for side in (a, b)))
        digests.append((len(a), len(b), len(ends), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts, best = Counter(p for ls in links for p in set(ls)), defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for i, (ls, (n_a, n_b, n_groups, digest)) in enumerate(zip(links, digests)):
        assert found[i] == (n_a, n_b, n_groups, len(ls), sum(counts[p] == best[p[0]] for p in ls),
                            sum(counts[p] for p in ls), digest), texts[i]


def test_rare_links_are_counted_as_frequent_ones(spark, texts, monkeypatch):
    aligned = token_alignment.align(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    counts = token_alignment.link_counts(aligned).cache()
    all_frequent = sorted(map(tuple, token_alignment.link_support(aligned, counts, "doc_id").collect()))
    monkeypatch.setattr(token_alignment, "FREQUENT", 100)
    assert sorted(map(tuple, token_alignment.link_support(aligned, counts, "doc_id").collect())) == all_frequent


def test_gallop_finds_what_bisection_finds():
    r = random.Random(1)
    for _ in range(300):
        longer = sorted(r.sample(range(1, 400), r.randrange(1, 90)))
        shorter = sorted(r.sample(range(1, longer[-1] + 1), min(longer[-1], r.randrange(1, 9))) + [longer[-1]])
        assert token_alignment.gallop(shorter, longer) == [bisect_left(longer, n) for n in shorter]


def test_an_empty_table_gives_no_rows(spark):
    assert token_alignment.align(spark.createDataFrame([], "doc_id string, text string")).collect() == []
