"""Shared lines, word search and token alignment against brute force. All texts here
are made up for the tests."""

import functools
import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from loomcast.llm import lexical_search, line_dedup, token_alignment
from loomcast.llm.support import prepare

LONG_LINE = "Terms and Conditions apply here"


@pytest.fixture(scope="module")
def session(spark):
    return prepare(spark)


def table(session, rows):
    """Documents with names that the operators use themselves."""
    return session.createDataFrame([(i, t, "own", 1) for i, t in rows], "doc_id long, text string, lines string, `at.key` int")


def brute_lines(rows, min_docs=3, min_chars=20):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(fold)
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        ids = [holders[key(line)] - {None} for line in lines]
        kept = [line for line, own in zip(lines, ids) if len(key(line)) < min_chars or len(own) < min_docs or max(own) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_common_lines_equal_brute_force(session):
    rng = random.Random(1)
    pool = [LONG_LINE, f" \t{LONG_LINE.upper()}\r", "É" * 20, "é" * 20, "short line", "", "x" * 19, "y" * 20, "漢" * 25,
            *[f"line number {i} of many others" for i in range(40)]]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 12)))) for i in range(150)]
    rows += [(200 + i, LONG_LINE) for i in range(60)]
    rows += [(300, None), (301, ""), (302, "\n\n"), (303, "\n".join([LONG_LINE, "z"] * 20_000)), (304, LONG_LINE + "\n"),
             (None, LONG_LINE + "\nown"), (5, rows[5][1]), (6, LONG_LINE + "\nsecond text of one id")]
    found = line_dedup.drop_common_lines(table(session, rows).repartition(5))
    assert found.columns == ["doc_id", "text", "at.key", "lines"]
    got = [(r.doc_id, *r.lines) for r in found.collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=key) == sorted(brute_lines(rows), key=key)


def brute_ranks(docs, items, top):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    bags = {i: Counter(terms(t)) for i, t in docs}
    held = {i: b for i, b in bags.items() if b}
    number, total = len(held), sum(sum(b.values()) for b in held.values())
    df = Counter(t for b in held.values() for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in held.items():
            m = 10 + 90 * sum(bag.values()) * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(terms(text)) if t in bag)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [200_000, 30])
def test_ranked_documents_equal_brute_force(session, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical_search, "STEP_PRODUCTS", 50)
    monkeypatch.setattr(lexical_search, "STEP_BYTES", 100)
    rng = random.Random(2)
    pool = ["the", "The", "ÉA", "éa", "x1", "don't", "漢字", "a-b", "K", *[f"w{i}" for i in range(60)]]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(pool, k=n))
    docs = [(i, text(rng.randrange(1, 50))) for i in range(200)]
    docs += [(300 + i, docs[7][1]) for i in range(40)] + [(400, None), (401, ""), (402, "..."), (403, "w1 " * 5000), (404, "q" * 5000)]
    items = [(i, text(8)) for i in range(20)] + [(50, None), (51, "!"), (52, docs[7][1]), (53, "unknown words"), (54, "w1 w1 w1")]
    found = lexical_search.rank_documents(table(session, docs).repartition(4), session.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()) == brute_ranks(docs, items, 10)


def test_ranking_without_queries_or_documents(session):
    none, some = table(session, []), table(session, [(1, "a b"), (1, "a b"), (None, "a")])
    items = session.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(some, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(none, items).count() == 0
    assert [r.doc_id for r in lexical_search.rank_documents(some, items).orderBy("rank").collect()] == [None, 1, 1]
    other = table(session, [(1, "a b"), (1, "a b"), (None, "a b"), *[(i, "c") for i in range(5, 20)]])
    assert [r.doc_id for r in lexical_search.rank_documents(other, items).orderBy("rank").collect()] == [1, 1, None]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as first, open(f"{folder}/piece_bpe_32k.model", "rb") as second:
        return first.read(), second.read()


@functools.cache
def byte_level_tokenizer(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def brute_alignment(aligner, text, definition):
    """Groups by walking over whole tokenised texts, and links by comparing all ranges."""
    if not text:
        return "", Counter()
    ids = byte_level_tokenizer(definition).encode(" " + text, add_special_tokens=False).ids, aligner.second.encode(text)
    parts = [[table[i] for i in own] for table, own in zip(aligner.bytes, ids)]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return "", Counter()
    ends = [[sum(map(len, p[:i + 1])) for i in range(len(p))] for p in parts]
    groups, done = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(own, at) if done < e <= end) for own, at in zip(ids, ends)))
        done = end
    links = Counter((a, b) for a, p, e in zip(ids[0], parts[0], ends[0]) for b, q, f in zip(ids[1], parts[1], ends[1])
                    if e - len(p) < f and f - len(q) < e)
    return ";".join(groups), links


def odd_texts(count):
    rng = random.Random(3)
    parts = ["a", "the", " the", "ing", " ", "  ", "\n", "\t", "\r\n", "é", "漢字", "'s", "<|endoftext|>", "<s>", "<0x41>", "12", "\x00",
             "?!", "\xa0", "🎉", "\x1c", "ﬁ"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(count)]
    return [*made, None, "", " ", "  ", "a ", " a", "\n", "under▁score", made[0], made[0]]


@pytest.mark.parametrize("in_memory", [2_000_000, 40])
def test_aligned_tokens_equal_brute_force(session, vocabularies, monkeypatch, in_memory):
    monkeypatch.setattr(token_alignment, "PAIRS_IN_MEMORY", in_memory)
    texts = [*odd_texts(200), "many words of one text " * 8000]
    aligner = token_alignment.Aligner(*vocabularies)
    expected = [brute_alignment(aligner, t, vocabularies[0]) for t in texts[:-1]]
    docs = table(session, list(enumerate(texts)))
    found = {r.doc_id: r for r in token_alignment.align_tokens(docs.where("doc_id < 210"), *vocabularies).collect()}
    counts = Counter(pair for _, links in expected for pair in links)
    top = {}
    for (a, _), n in counts.items():
        top[a] = max(top.get(a, 0), n)
    for i, (groups, links) in enumerate(expected):
        assert found[i].groups == groups
        assert found[i].n_links == sum(links.values())
        assert found[i].n_best == sum(n for pair, n in links.items() if counts[pair] == top[pair[0]])
        assert found[i].count_sum == sum(n * counts[pair] for pair, n in links.items())
    long = token_alignment.align_tokens(docs.where("doc_id = 210"), *vocabularies).first()
    one = aligner.close(token_alignment.Tokens(*[x for own in aligner.tokens([token_alignment.words_of(texts[-1])]) for x in own[:2]]),
                        aligner.tokens([token_alignment.words_of(texts[-1])])[0][1][-1:])[0]
    assert (long.n_a, long.n_b, long.groups) == (one.n_a, one.n_b, one.groups[:-1])


def test_fragments_compose_in_any_nesting(vocabularies):
    aligner, rng = token_alignment.Aligner(*vocabularies), random.Random(4)
    for text in filter(None, odd_texts(150)):
        for size in (3, 11):
            parts = [token_alignment.align_range(aligner, *r, i == 0) for i, r in enumerate(token_alignment.cut_ranges(text, size))]
            while len(parts) > 1:
                i = rng.randrange(len(parts) - 1)
                parts[i:i + 2] = [aligner.join(*parts[i:i + 2])]
            groups, links = brute_alignment(aligner, text, vocabularies[0])
            assert (parts[0].groups.groups[:-1] if parts[0].right else "") == groups
            if groups:
                assert dict(zip(parts[0].groups.pairs.tolist(), parts[0].groups.times.tolist())) == {
                    a * aligner.base + b: n for (a, b), n in links.items()}
                assert not len(parts[0].tail.a) and not len(parts[0].head.b)


def test_no_documents_to_align(session, vocabularies):
    assert token_alignment.align_tokens(table(session, []), *vocabularies).count() == 0
