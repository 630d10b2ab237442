"""Corpus operators against brute force, round trips and held-out rows. All texts,
vectors and labels here are made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomcast.llm import (embeddings, fingerprints, jaccard_join, language, pieces, quality, repeated_text, source_mix,
                          token_files, toxicity)
from loomcast.llm.support import components, prepare

DOCS = "doc_id long, text string, lang string, source string, row string, n_chars long"


@pytest.fixture(scope="module")
def session(spark):
    return prepare(spark)


def words(rng, n, size=400):
    return " ".join("".join(rng.choices("abcdefgh", k=3)) + str(rng.randrange(size)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts with copies, near copies and shared passages, then odd rows."""
    rng = random.Random(5)
    base = [words(rng, rng.randrange(5, 120)) for _ in range(30)]
    passage = words(rng, 40)
    near = base[3].split()
    near[len(near) // 2] = "changed"
    made = base + [base[0], base[0], " ".join(near), base[7] + " " + passage, passage + " " + base[9],
                   "é" * 80, "é" * 81, "ab" * 3000, "x" + "ab" * 3000, words(rng, 30_000)]
    return [*made, None, "", " ", "!!!", "!!!", "\n\n", "one", "漢字かな交じり文", "▁ a▁b", "<|endoftext|>, It's DONE."]


@pytest.fixture(scope="module")
def docs(session, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "own", None)
            for i, t in enumerate(texts)]
    return session.createDataFrame(rows, DOCS).repartition(3)


def by_id(df, key="doc_id"):
    return sorted((r.asDict(recursive=True) for r in df.collect()), key=lambda r: (r[key] is None, r[key]))


def test_components_are_smallest_reachable_nodes(session):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    parent = {n: n for e in edges for n in e}
    for _ in parent:
        for a, b in edges:
            parent[a] = parent[b] = min(parent[a], parent[b])
    found = {r.node: r.component for r in components(session.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {n: c for n, c in parent.items() if n in found}
    assert set(found) == {n for a, b in edges if a != b for n in (a, b)}


def test_jaccard_join_equals_all_pairs(docs, texts):
    sets = []
    for t in texts:
        own = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", (t or "").lower())
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    links = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) * 5 >= 4 * len(a | b)] for i, a in enumerate(sets)]
    found = by_id(jaccard_join.join_similar(docs))
    assert [r["n_links"] for r in found] == [len(x) for x in links]
    assert [r["class_id"] for r in found] == [min([i, *x]) for i, x in enumerate(links)]
    kept = {r["doc_id"] for r in by_id(jaccard_join.keep_one_of_each(docs))}
    assert kept == {i for i, x in enumerate(links) if min([i, *x]) == i}


def test_large_group_of_near_copies(session):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(700):
        own = list(base)
        own[rng.randrange(150)] = f"new{i}"
        rows.append((i, " ".join(own)))
    found = jaccard_join.join_similar(session.createDataFrame(rows, "doc_id long, text string"))
    assert found.agg(F.max("class_id"), F.min("n_links"), F.max("n_links")).first()[:] == (0, 699, 699)


def brute_removed(texts, size=50):
    first = {}
    data = [(t or "").encode() for t in texts]
    for i, b in enumerate(data):
        for s in range(len(b) - size + 1):
            first.setdefault(b[s:s + size], i)
    for i, b in enumerate(data):
        gone = np.zeros(len(b), dtype=bool)
        for s in range(len(b) - size + 1):
            if first[b[s:s + size]] < i:
                gone[s:s + size] = True
        yield b, gone


def test_repeated_text_equals_brute_force(docs, texts):
    found = by_id(repeated_text.remove_repeats(docs))
    assert set(found[0]) == {*docs.columns, "repeats"}
    for row, (data, gone) in zip(found, brute_removed(texts)):
        own = row["repeats"]
        assert bytes(own["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        marked = np.zeros(len(data), dtype=bool)
        for span in own["spans"]:
            marked[span["start"]:span["end"]] = True
        assert (marked == gone).all() and own["n_bytes"] == len(data)
        assert "�" not in row["text"]


def test_corpus_order_is_alphabetical_among_starts_with_one_trigger():
    rng = random.Random(8)
    size, shared = 50, "a trigger of passages"
    texts = ["".join(rng.choices("ab\0 ", k=40)) + shared + "".join(rng.choices("ab\0 ", k=rng.randrange(9, 40)))
             for _ in range(60)]
    phrases = repeated_text.Phrases([t.encode() for t in texts], size)
    begins, parts = [], []
    for owner, start, count in zip(phrases.owner, phrases.start, phrases.count):
        begins.append(sum(map(len, parts)))
        parts.append(texts[owner].encode()[start:start + count + size - 1])
    data = np.frombuffer(b"".join(parts), np.uint8)
    trigger, own, word, length, words_, after = repeated_text._cut_at_triggers(
        data, np.array(begins), phrases.count, size)
    strings = [part[i:i + size] for part, n in zip(parts, phrases.count) for i in range(n)]
    first = np.cumsum(own) - own
    for value in np.unique(trigger):
        rows = np.flatnonzero(trigger == value)
        order, new = repeated_text._corpus_order(own[rows], word[rows], length[rows], words_[rows], after[rows])
        mine = [strings[first[r] + i] for r in rows for i in range(own[r])]
        found = [mine[i] for i in order]
        assert found == sorted(mine)
        assert [found[i] for i in new] == sorted(set(mine))


@pytest.mark.parametrize("size", [5, 21, 50, 300])
def test_repeats_of_any_length_equal_brute_force(session, size):
    rng = random.Random(size)
    passages = ["".join(rng.choices(rng.choice(["ab", "a\0", "abcdefgh "]), k=rng.randrange(1, 400))) for _ in range(8)]
    made = ["".join(rng.choice(passages)[rng.randrange(20):] for _ in range(rng.randrange(8))) for _ in range(40)]
    found = by_id(repeated_text.remove_repeats(
        session.createDataFrame(list(enumerate(made)), "doc_id long, text string"), size))
    for row, (data, gone) in zip(found, brute_removed(made, size)):
        assert bytes(row["repeats"]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()


def test_toxic_documents_are_rejected_and_graded(session):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 6 == 0
        own = words(rng, 60).split()
        for _ in range(rng.choice([1, 1, 5]) if toxic else 0):
            own.insert(rng.randrange(len(own)), rng.choice(["grumble", "sneer", "spite"]))
        rows.append((i, " ".join(own), "clash"))
        labels.append((i, int(toxic)))
    rows += [(900, None, None), (901, "", None), (None, "spite spite sneer", None)]
    docs = session.createDataFrame(rows, "doc_id long, text string, toxicity string")
    marks = session.createDataFrame([x for x in labels if x[0] % 2] + [x for x in labels if x[0] % 4 == 0],
                                    "doc_id long, toxic int")
    found = by_id(toxicity.score_severity(docs, toxicity.fit_severity(docs, marks)))
    wrong = sum(r["toxicity"]["rejected"] != (r["doc_id"] % 6 == 0) for r in found if r["doc_id"] is not None and r["doc_id"] < 900)
    assert wrong <= 9
    assert found[-1]["toxicity"]["rejected"] and not found[900]["toxicity"]["rejected"]
    severe = [r["toxicity"]["expected_severity"] for r in found[:900] if len(re.findall("grumble|sneer|spite", r["text"])) == 5]
    mild = [r["toxicity"]["expected_severity"] for r in found[:900] if len(re.findall("grumble|sneer|spite", r["text"])) == 1]
    assert np.mean(severe) > np.mean(mild) > 0.5
    unlabelled = toxicity.fit_severity(docs, marks.where("toxic = 0"))
    assert toxicity.score_severity(docs, unlabelled).where("toxicity.rejected").isEmpty()


def test_mix_meets_target_marginals(session):
    rng = random.Random(4)
    rows = [(i, words(rng, 20) + (" | a" if i % 4 == 0 else ""), rng.choice(["en", "en", "en", "de"]),
             rng.choice(["big", "big", "big", "small"])) for i in range(3000)] + [(None, None, None, None)]
    docs = session.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, "de": 0.4}, "topic": 1.0}
    mixed = source_mix.mix_sources(docs, targets).select("*", (F.col("mix.tokens") * F.col("mix.probability")).alias("w"))
    total = mixed.agg(F.sum("w")).first()[0]
    for column, group, share in (("source", "big", 0.5), ("lang", "de", 0.4)):
        assert mixed.where(F.col(column) == group).agg(F.sum("w")).first()[0] / total == pytest.approx(share, abs=1e-6)
    kept = mixed.where("mix.kept").agg(F.sum("mix.tokens")).first()[0]
    assert kept == pytest.approx(total, rel=0.1)
    assert mixed.where("doc_id is null and mix.kept").count() == 1


@pytest.mark.parametrize("rare", [{"lang": "es", "source": "s1"}, {"lang": "en", "source": "tiny"}])
def test_a_rare_group_is_kept_whole_and_leaves_the_sample_large(session, rare):
    rows = [(i, "a b c d e " * 100, "en", f"s{i % 20}") for i in range(2000)] + [(2000, "a b", rare["lang"], rare["source"])]
    mixed = source_mix.mix_sources(session.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    chance = {r.doc_id: r.probability for r in mixed.select("doc_id", "mix.probability").collect()}
    assert chance[2000] == 1 and min(chance.values()) > 0.95


def test_a_power_lifts_every_source(session):
    rows = [(i, "a b c d", "en", f"s{int(i ** 0.5)}") for i in range(10_000)]
    docs = session.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = source_mix.mix_sources(docs, {"source": 0.5, "lang": 1.0, "topic": 1.0})
    found = {r[0]: r[1:] for r in mixed.groupBy("source").agg(F.sum("mix.tokens"), F.sum(F.col("mix.tokens") * F.col("mix.probability"))).collect()}
    assert len(found) == 100
    scale = {own ** 0.5 / kept for own, kept in found.values() if own > 100}
    assert max(scale) == pytest.approx(min(scale), rel=1e-5)


@pytest.fixture(scope="module")
def small_model():
    tokens = ["<unk>", "▁", "a", "b", "ab", "▁ab", "▁a", "é", "aba", "▁▁", *[f"<0x{b:02X}>" for b in range(256)]]
    scores = [-np.inf, -3.0, -2.0, -2.5, -3.2, -3.5, -3.1, -4.0, -3.9, -1.0] + [-9.0] * 256
    return pieces.PieceModel(tokens, scores, {b: 10 + b for b in range(256)})


def test_pieces_are_the_best_split(small_model):
    rng = random.Random(6)
    score = dict(zip([b for b in small_model.bytes], small_model.scores))

    def best(text):
        top = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                if text[start:end].encode() in score:
                    top[end] = max(top[end], top[start] + score[text[start:end].encode()])
        return top[-1]

    for _ in range(60):
        text = "".join(rng.choices("ab é", k=rng.randrange(1, 14)))
        ids = small_model.encode([text])[0]
        assert sum(small_model.scores[i] for i in ids) == pytest.approx(best("▁" + text.replace(" ", "▁")))


def test_pieces_may_hold_and_cross_spaces():
    tokens = ["▁", "a", "b", "▁a", "▁▁▁▁", "a▁b", *[f"<0x{b:02X}>" for b in range(256)]]
    model = pieces.PieceModel(tokens, [-3.0, -2.0, -2.0, -3.5, -4.0, -2.5] + [-9.0] * 256, {b: 6 + b for b in range(256)})
    assert [x.tolist() for x in model.encode(["    a", "a b", "b   ▁ a"])[:2]] == [[4, 3], [0, 5]]
    for text in ("b   ▁ a", "    ▁▁  a b ", " ▁", "a▁b"):
        assert model.decode(model.encode([text])[0]) == text


def test_pieces_decode_to_every_text(docs, texts, small_model):
    back = by_id(pieces.decode_pieces(pieces.encode_pieces(docs, small_model), small_model))
    assert [r["decoded"] for r in back] == [t or "" for t in texts]


def test_packed_blocks_return_all_ids():
    rng = np.random.default_rng(7)
    for size in (0, 1, 255, 256, 257, 5000):
        ids = np.where(rng.random(size) < 0.05, rng.integers(0, 2 ** 32, size), rng.integers(100, 400, size)).astype(np.uint32)
        packed = token_files.pack_blocks(ids)
        assert (token_files.unpack_blocks(packed) == ids).all()
        assert (token_files.unpack_blocks(packed, size // 3, size // 2) == ids[size // 3:size // 2]).all()
    assert len(token_files.pack_blocks(np.full(100_000, 9, np.uint32))) < 10_000


def test_token_shards_hold_the_tokenizers_ids(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    made = tokenizers.Tokenizer(tokenizers.models.BPE(
        vocab={c: i for i, c in enumerate(tokenizers.pre_tokenizers.ByteLevel.alphabet())}, merges=[]))
    made.normalizer = tokenizers.normalizers.Lowercase()
    made.pre_tokenizer = tokenizers.pre_tokenizers.Sequence([
        tokenizers.pre_tokenizers.WhitespaceSplit(), tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)])
    at, expected = 0, []
    for i, t in enumerate(texts):
        ids = np.array(made.encode(t or "").ids + [1], "<u4")
        expected.append({"doc_id": i, "start": at, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())})
        at += len(ids)
    assert by_id(token_files.tokenized(docs, made.to_str())) == expected


@pytest.mark.parametrize("word, parts", [
    ("Word...", ("word", "...")), ("mot\u00e9!", ("mot\u00e9", "!")), ("a_", ("a", "_")), ("...", ("...", "")),
    ("\u0130.", ("\u0130.", "")), ("\u095e{", ("\u095e{", "")),  # these letters end in a mark once normalised
])
def test_punctuation_is_split_only_from_plain_letters(word, parts):
    assert token_files.WordTokenizer._split(word) == parts


def test_fingerprints_match_a_direct_winnowing(docs, texts):
    found = by_id(fingerprints.compare_with_edits(docs))
    for i, row in enumerate(found):
        own, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        assert row["edited_sha256"] == hashlib.sha256((own[:len(own) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1 and row["n_chars"] == len(own)
        assert bool(row["fingerprint"]) == bool(own)
    assert found[0]["fingerprint"] == found[30]["fingerprint"] == found[31]["fingerprint"]


def test_short_texts_share_entries_with_their_edits(session):
    rng = random.Random(11)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(15))) for i in range(60)]
    found = fingerprints.compare_with_edits(session.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("near_edited = 0").isEmpty()


def test_windows_keep_the_rightmost_smallest_hash(session):
    made = session.createDataFrame([(0, "a b c d e " * 12)], "doc_id long, text string")
    steps = made.select(fingerprints.word_hashes(F.col("text")).alias("w")).select(fingerprints.rolled_grams(F.col("w")).alias("g"))
    grams, kept = steps.select("g", fingerprints.smallest_of_windows(F.col("g")).alias("k")).first()
    places = [fingerprints.POSITIONS - (x & fingerprints.POSITIONS) for x in kept]
    hashes = [g >> 31 for g in grams]
    size = fingerprints.WINDOW
    expected = []
    for lo in range(len(hashes) - size + 1):
        window = hashes[lo:lo + size]
        expected.append(lo + size - window[::-1].index(min(window)))
    assert places == sorted(set(expected))


def test_languages_of_held_out_and_mixed_texts(session):
    rng = random.Random(8)
    sounds = {"aa": ["ba", "ka", "ta"], "bb": ["eli", "eri", "esi"], "cc": ["oux", "uor", "ouz"]}
    text = lambda name, n: " ".join("".join(rng.choices(sounds[name], k=rng.randrange(1, 4))) for _ in range(n))
    rows = [(i, text(n, 40), n) for i, n in enumerate(["aa", "bb", "cc"] * 60)]
    train = session.createDataFrame(rows[:120] + [(500, None, "aa"), (501, "ba", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(train)
    odd = [(900, text("aa", 60) + " " + text("bb", 30), None), (901, None, None), (902, "123 !?", None), (903, "", None)]
    found = by_id(language.detect_languages(session.createDataFrame(rows[120:] + odd, train.schema), model))
    assert all(r["language"]["lang"] == r["lang"] for r in found[:60])
    assert {x["lang"] for x in found[60]["language"]["languages"]} == {"aa", "bb"}
    assert found[60]["language"]["score"] == pytest.approx(2 / 3, abs=0.1)
    assert [r["language"]["lang"] for r in found[61:]] == ["und"] * 3
    nothing = language.fit_languages(train.where("lang is null"))
    assert {r["language"]["lang"] for r in by_id(language.detect_languages(train, nothing))} == {"und"}


def test_letters_of_several_bytes_stay_in_their_word():
    (grams, begins, owner), = language.gram_steps(["però1", "вгй"])
    assert len(grams) == len("peròвгй".encode()) and owner.tolist() == [0, 1]


def test_quality_on_held_out_documents(session):
    rng = random.Random(9)
    rows, marks = [], []
    for i in range(600):
        good = i % 3 > 0
        rows.append((i, words(rng, 40) if good else " ".join(f"##{x}$$" for x in words(rng, 30).split()), "en", f"s{i % 4}"))
        if i % 2:
            marks.append((i, int(good)))
    docs = session.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = session.createDataFrame(marks, "doc_id long, quality int")
    found = by_id(quality.score_quality(docs, quality.fit_quality(docs, labels)))
    right = [r["quality"]["high_quality"] == (r["doc_id"] % 3 > 0) for r in found[:600] if r["doc_id"] % 2 == 0]
    assert np.mean(right) > 0.95
    assert quality.fit_quality(docs, labels.where("quality = 1")) is None


def test_every_unlabelled_document_can_be_learned_from(session, monkeypatch):
    rows = [(i, ("good words " if i % 2 else "## $$ ") * 9, "en", f"s{i % 2}") for i in range(6000)]
    docs = session.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = session.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    seen = []
    monkeypatch.setattr(quality, "co_train", lambda views, y, exchange: seen.extend(
        exchange([quality.fit_logistic(x, y) for x in views], 0.5, 0.5)))
    quality.fit_quality(docs, labels, pseudo_labelled=10_000)
    assert [len(marks) for _, marks in seen] == [5900, 5900]


def test_vector_links_equal_all_pairs(session):
    rng = np.random.default_rng(10)
    base = rng.normal(size=(40, 16))
    made = np.concatenate([base] + [base[:k] + rng.normal(scale=0.05, size=(k, 16)) for k in (20, 20, 10)]
                          + [base[:1] + rng.normal(scale=0.01, size=(900, 16))])
    label = np.arange(len(made)) % 40 % 2
    rows = [(i, v.astype(np.float32).tolist(), int(k)) for i, (v, k) in enumerate(zip(made, label))]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(6000, rows[0][1], None), rows[0]]
    found = by_id(embeddings.link_vectors(session.createDataFrame(rows, "vec_id long, embedding array<float>, label int")), "vec_id")
    unit = np.array([r[1] for r in rows[:len(made)]], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    assert [r["n_links"] for r in found] == [*linked.sum(axis=1).tolist(), *[0] * 7]
    assert all(r["kept"] for r in found[-7:])
    root = np.arange(len(made))
    for _ in range(10):
        root = np.minimum(root, np.where(linked, root[None, :], len(made)).min(axis=1))
    assert [r["component_id"] for r in found[:len(made)]] == root.tolist()


def test_vectors_are_sent_once_per_block_of_their_label(session, monkeypatch):
    """However many cells lie in reach, and with the same links from one block or several."""
    rng = np.random.default_rng(11)
    base = rng.normal(size=(300, 8))
    made = np.concatenate([base, base + rng.normal(scale=0.04, size=base.shape), base[:1] + rng.normal(scale=0.02, size=(200, 8))])
    rows = [(i, v.tolist(), i % 300 % 2) for i, v in enumerate(made)]
    vectors = session.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(embeddings, "VECTORS_PER_CELL", 10)
    sent, deal = [], embeddings.deal_blocks
    monkeypatch.setattr(embeddings, "deal_blocks", lambda *own: sent.append(deal(*own)) or sent[-1])
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    found = by_id(embeddings.link_vectors(vectors), "vec_id")
    assert [r["n_links"] for r in found] == (linked.sum(axis=1) - 1).tolist()
    assert sent[0].count() == len(rows)
    monkeypatch.setattr(embeddings, "BLOCK_BYTES", 8_000)
    assert by_id(embeddings.link_vectors(vectors), "vec_id") == found
    assert sent[1].count() == sum(n * -(-n * 64 // 8_000) for n in np.bincount(label).tolist())


def test_empty_tables_give_empty_results(session, docs, small_model):
    none, labels = docs.where("false"), session.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [
        jaccard_join.join_similar(none), repeated_text.remove_repeats(none), source_mix.mix_sources(none),
        pieces.encode_pieces(none, small_model), fingerprints.compare_with_edits(none),
        toxicity.score_severity(none, toxicity.fit_severity(none, labels)),
        quality.score_quality(none, quality.fit_quality(none, labels)),
        language.detect_languages(none, language.fit_languages(none)),
        embeddings.link_vectors(session.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_many_sweeps_keep_the_plan_small(session, monkeypatch):
    """The plan of the cells stays as small after 40 sweeps as before them."""
    monkeypatch.setattr(source_mix, "TOLERANCE", -1.0)
    rows = [(f"s{i % 30}", ["en", "de", "es"][i % 3], f"t{i % 4}", float(1 + i * i % 97)) for i in range(300)]
    cells = session.createDataFrame(rows, "source string, lang string, topic string, n double").groupBy(
        "source", "lang", "topic").agg(F.sum("n").alias("n"))
    sizes = []
    for sweeps in (2, 40):
        monkeypatch.setattr(source_mix, "SWEEPS", sweeps)
        done = source_mix.fit_cells(cells, {"source": 0.5, "lang": {"en": 0.4, "de": 0.3, "es": 0.3}, "topic": 0.9})
        sizes.append(int(done._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()).bit_length())
        assert done.count() == cells.count()
    assert sizes[1] <= sizes[0] + 8
