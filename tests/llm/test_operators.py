"""Every corpus operator on small tables with nulls, repeats, ties and odd columns."""

import os
import random
import re
import zlib
from functools import lru_cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm import (class_lm, language_id, packing, quality_classifier, quality_rules,
                          simhash_dedup, source_mixing, token_files, toxicity, vector_dedup)
from reelrank.llm.components import connected_components
from reelrank.llm.source_mixing import Share
from reelrank.llm.tokenization import CachedTokenizer
from reelrank.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, kept string, score int"
RNG = random.Random(5)
VOWELS, OTHERS = "aeiou", "bdgklmnprst"


def prose(n, rng=RNG):
    """Made-up words for the tests."""
    return " ".join("".join(rng.choice(OTHERS) + rng.choice(VOWELS) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


COPY = prose(120)
# Made up for the tests: nulls, blanks, white space runs, repeats, ties and a long text.
ODD = [(1, None, "en", "a", "x", 1), (2, "", None, None, None, None), (3, " \n\t ", "en", "b", "x", 1),
       (4, COPY, "en", "a", "x", 1), (4, COPY, "en", "a", "x", 1), (5, COPY + " end", "de", "a", "x", 1),
       (None, prose(40), "en", "b", "x", 1), (7, "one two", "en", "b", "x", 1),
       (8, "a  b\n\nc\td <|endoftext|> é ß ", "de", None, "x", 1), (9, prose(30_000), "en", "c", "x", 1),
       (10, "again and over and out we go " * 30, "en", "c", "x", 1), (11, "12 34 #*$", "en", "c", "x", 1),
       (12, "", "en", "nothing but empty texts", "x", 1)]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    return spark.createDataFrame(ODD if request.param == "odd" else [], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=None)
def plain_tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


def ids_of(name, text, specials_as_text=False):
    tokenizer = plain_tokenizer(name)
    tokenizer.encode_special_tokens = specials_as_text
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("after_space", [False, True])
@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_tokenizer_equals_the_whole_text(name, specials_as_text, after_space):
    texts = [r[1] for r in ODD] + [" a", "a ", "\na b", "b \na", "\n", " ", "a ́b", "don't  do", "ΑΣ ας",
                                   "<|endoftext|>", "a<|endoftext|>b", "a <|endoftext|> <|ENDOFTEXT|>"]
    cached = CachedTokenizer(tokenizer_file(name), specials_as_text)
    for _ in range(2):
        ids, bounds = cached.encode(texts, after_space)
        for text, a, b in zip(texts, bounds, bounds[1:]):
            text = " " + text if after_space and text else text
            assert ids[a:b].tolist() == ids_of(name, text, specials_as_text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_that_hold_the_mark_between_words(name):
    cached = CachedTokenizer(tokenizer_file(name))
    texts = ["plain words come first", "a \u0001 b", "x\u0001y \u0001\u0001 z", "'s 's it's"]
    for text in texts:  # apart, so that some batches hold the mark and others don't
        assert cached.encode([text])[0].tolist() == ids_of(name, text)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1003 // 8) * bits
    for a, b in ((0, 1003), (5, 5), (17, 900), (1002, 1003)):
        assert token_files.unpack_bits(packed, bits, a, b).tolist() == ids[a:b].tolist()


def test_token_files_round_trip(spark, docs):
    folder = new_run_dir(spark, "tokens")
    token_files.write_tokens(docs, folder, tokenizer_file("byte_bpe_50k.json"), block_ids=500)
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: i or 0)
    texts, corpus = {r.doc_id: r.text for r in docs.collect()}, []
    for r in rows:
        ids = ids_of("byte_bpe_50k.json", texts[r.doc_id]) + [0]
        assert r.start == len(corpus) and r.n_tokens == len(ids)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        corpus += ids
    for a, b in ((0, 3), (490, 1600), (len(corpus) - 1, len(corpus))):
        assert token_files.read_range(spark, folder, a, b).tolist() == corpus[max(a, 0):b]


def test_packed_sequences_hold_every_token_once(spark, docs):
    pieces = packing.cut_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, max_tokens=256)
    packed = packing.pack_pieces(pieces, 256)
    found = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in packed.collect())
    expected = []
    for r in docs.collect():
        ids = ids_of("word_bpe_49k.json", r.text) + [2]
        expected += [ids[i:i + 256] for i in range(0, len(ids), 256)]
    assert found == sorted(expected)
    made = packing.sequences(packed).collect()
    assert all(len(r.ids) == 4 * r.n_tokens <= 4 * 256 for r in made)
    assert sum(r.n_tokens for r in made) == sum(map(len, expected))
    assert sorted(r.sequence_id for r in made) == list(range(len(made)))


def test_pack_plan_fills_sequences():
    rng = np.random.default_rng(1)
    histogram = dict(zip(*(x.tolist() for x in np.unique(rng.integers(1, 1025, 20_000), return_counts=True))))
    runs = packing.plan_packs(histogram, 1024)
    filled = {}
    for length, _, n, first, offset in sorted(runs, key=lambda r: r[4]):
        for i in range(first, first + n):
            assert filled.get(i, 0) == offset
            filled[i] = offset + length
    assert max(filled.values()) <= 1024 and sum(filled.values()) > 0.98 * 1024 * len(filled)


def test_mix_gives_each_source_its_target(spark, docs):
    shares = (Share(3, 1.5, 0.5), Share(1), Share(2, 0.5, 1.5))
    mixed = source_mixing.mix_sources(docs, shares, share_of_words=1.5, max_repeats=2)
    rows = mixed.collect()
    assert len(rows) == docs.count()
    taken, target = {}, {}
    for r in rows:
        assert r["size"] == len(words(r.doc.text)) and 0 <= r.taken <= 2 * r["size"]
        assert all(0 <= c.position <= 1 for c in r.copies)
        taken[r.doc.source] = taken.get(r.doc.source, 0) + r.taken
        target[r.doc.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in taken)
    assert sum(taken.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows), abs=2)
    seen = source_mixing.training_documents(mixed)
    assert seen.columns == docs.columns
    # Copies are whole: one that the mix takes by half or more stays, others go.
    expected = [str(r.doc) for r in rows for c in r.copies if 2 * c.words >= r["size"]]
    assert sorted(str(r) for r in seen.collect()) == sorted(expected)


def test_position_inverts_the_schedule(spark):
    done = spark.createDataFrame([(x / 10,) for x in range(11)], "x double")
    for start, end in ((1.0, 1.0), (1.5, 0.5), (0.0, 2.0), (2.0, 0.0)):
        s = F.struct(F.lit(start).alias("start"), F.lit(end).alias("end"))
        for r in done.withColumn("s", s).select("x", source_mixing._position(F.col("x")).alias("t")).collect():
            assert start * r.t + (end - start) * r.t ** 2 / 2 == pytest.approx(r.x, abs=1e-9)


def slow_fingerprint(text, n=3):
    low = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    shingles = [" ".join(low[i:i + n]) for i in range(max(1, len(low) - n + 1))] if low else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(docs):
    rows = simhash_dedup.near_duplicates(docs, 3, 3).collect()
    prints = {r.doc_id: slow_fingerprint(r.text) for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        assert int(r.fingerprint, 16) == prints[r.doc_id]
    component = {r.doc_id: r.component_id for r in rows}
    if rows:
        assert component[1] == component[2] == component[3] == 1
        assert component[7] == 7 and component[None] is None
    kept = simhash_dedup.keep_one(docs, 3, 3)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, set(component.values())))


def test_fingerprint_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "PART_SIZE", 50)  # so that shards are dealt out in parts
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False))
              for c in centres for _ in range(12)}
    prints |= {i for i in range(300)}  # all in one shard of three bands
    signed = np.array(sorted(prints), dtype=np.uint64)
    table = spark.createDataFrame([(int(p),) for p in signed.view(np.int64)], "print long")
    roots = dict(connected_components(simhash_dedup.link_fingerprints(table, 3)).collect())
    near = np.bitwise_count(signed[:, None] ^ signed[None]) <= 3
    reach = near.copy()
    while not np.array_equal(reach, wider := (reach.astype(int) @ near) > 0):
        reach = wider
    found = np.array([roots.get(int(p), int(p)) for p in signed.view(np.int64)])
    assert np.array_equal(found[:, None] == found[None], reach)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    roots = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[i] for i in range(100, 140)}) == 1
    assert roots[0] != roots[100]


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)  # so that cells are dealt out in blocks
    rng = np.random.default_rng(2)
    x = rng.normal(size=(30, 12)).repeat(6, axis=0) + rng.normal(scale=0.09, size=(180, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, x[0].tolist()), (501, (x[0] * 8).tolist())]
    bad = [(600, None), (601, [0.0] * 12), (602, [None] + [1.0] * 11), (603, [float("nan")] * 12),
           (604, [float("inf")] + [1.0] * 11), (605, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(table, 0.95).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    reach = near.copy()
    while not np.array_equal(reach, wider := (reach.astype(int) @ near) > 0):
        reach = wider
    ids = np.array([i for i, _ in rows])
    for i, (vec_id, _) in enumerate(rows):
        r = found[vec_id]
        assert (r.n_links, r.component_id) == (near[i].sum() - 1, ids[reach[i]].min())
        assert r.kept == (vec_id == r.component_id)
    assert all(found[i][1:] == (0, i, True) for i, _ in bad)
    assert vector_dedup.near_duplicates(table.limit(0), 0.95).collect() == []


def test_repetition_rules(docs):
    judged = quality_rules.apply_rules(docs.drop("lang"))
    assert judged.columns == [c for c in docs.columns if c != "lang"] + ["rules"]
    for r in judged.collect():
        w, windows = words(r.text), {}
        for i in range(len(w) - 4):
            windows.setdefault(tuple(w[i:i + 5]), []).append(i)
        repeated = {p for at in windows.values() if len(at) > 1 for i in at for p in range(i, i + 5)}
        assert (r.rules.n_words, r.rules.word_chars) == (len(w), sum(map(len, w)))
        assert r.rules.n_repeat_words == len(repeated) == sum(s.end - s.start for s in r.rules.spans)
        assert r.rules.base_failed == (len(w) < 10 or 5 * len(repeated) > len(w))
        assert r.rules.kept <= (not r.rules.base_failed)


def test_longest_repeat_equals_brute_force():
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 40))) for _ in range(60)]
    codes = np.array([ord(c) for t in texts for c in t], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = quality_rules.longest_repeats(codes, bounds, least=3)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        for i in range(len(text)):
            best = max((k for k in range(len(text) - i + 1) if any(
                text.startswith(text[i:i + k], j) for j in range(len(text)) if j != i)), default=0)
            assert found[a + i] == (best if best >= 3 else 0)


def test_a_long_passage_twice_is_rejected(spark):
    passage, rest = prose(80), prose(900)
    table = spark.createDataFrame([(1, f"{passage} {rest} {passage}"), (2, f"{passage} {rest}")],
                                  "doc_id long, text string")
    assert {r.doc_id: (r.rules.kept, r.rules.longest_repeat)
            for r in quality_rules.apply_rules(table).collect()} == {1: (False, 80), 2: (True, 0)}


def test_a_long_passage_twice_is_rejected_in_a_very_long_text():
    rng = random.Random(9)
    passage, rest = prose(400, rng), " ".join(f"{w}{i}" for i, w in enumerate(prose(10_000, rng).split()))
    judged = quality_rules._measure([f"{passage} {rest} {passage}", f"{passage} {rest}"]).to_pylist()
    assert [(r["kept"], r["longest_repeat"]) for r in judged] == [(False, 400), (True, 0)]


def test_quality_classifier(spark, docs):
    rng = random.Random(2)
    # Invented texts: plain words are good, words with symbols are not.
    made = [(i, prose(30, rng) if i % 4 else prose(30, rng).replace(" ", "### "), "en", f"s{i % 3}", None, None)
            for i in range(1000, 1200)]
    labels = spark.createDataFrame([(r[0], int(r[0] % 4 > 0)) for r in made[:100]] + [(None, 1), (1150, None)],
                                   "doc_id long, quality int")
    judged = quality_classifier.classify(docs.union(spark.createDataFrame(made, SCHEMA)), labels,
                                         host="source", path="lang")
    assert judged.columns == [*docs.columns, "quality"] and judged.count() == docs.count() + 200
    right = [r.quality.kept == (r.doc_id % 4 > 0) for r in judged.where("doc_id >= 1100").collect()]
    assert np.mean(right) > 0.97
    unlabelled = quality_classifier.classify(docs, labels.limit(0), "source", "lang").collect()
    assert len(unlabelled) == docs.count() and all(r.quality.kept for r in unlabelled)


def test_repeated_ordinary_words_are_low_quality():
    rng = random.Random(3)
    # Invented texts: the bad ones say a few ordinary words over and over.
    def text(good):
        if good:
            return prose(60, rng)
        few = prose(12, rng).split()
        return " ".join(rng.choice(few) for _ in range(60))
    good = np.arange(400) % 4 > 0
    texts = [text(g) for g in good]
    weights = quality_classifier.fit_evidence(quality_classifier.features(texts[:200]), good[:200].astype(float))
    assert np.mean((quality_classifier.features(texts[200:]) @ weights >= 0) == good[200:]) > 0.97


def test_small_sites_shrink_to_their_host(spark):
    def site(host, path, n, odds):
        return [(host, path, odds)] * n
    scored = spark.createDataFrame(site("a", "x", 400, 4.0) + site("a", "y", 1, -4.0) + site("b", "x", 400, -4.0)
                                   + site("b", "y", 300, -4.0), "host string, path string, evidence double")
    rates = {(r.host, r.path): r for r in quality_classifier.site_rates(scored).collect()}
    assert rates["a", "x"].path_rate > 0.9 and rates["b", "x"].path_rate < 0.1
    assert 0.02 < rates["a", "y"].path_rate  # its own mean, from one document, is below


def test_toxicity_learns_words_and_pairs(spark, docs):
    rng = random.Random(4)
    # Invented words stand for an insult (vex) and for a group's mention (orb): only both are toxic.
    made = []
    for i in range(2000, 3600):
        extra = ["vex"] * (i % 4 in (1, 3)) + ["orb"] * (i % 4 in (2, 3))
        made.append((i, " ".join([prose(12, rng), *extra, prose(5, rng)]), None, None, None, None))
    labels = spark.createDataFrame([(r[0], int(r[0] % 4 == 3)) for r in made[:1200]], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs.union(spark.createDataFrame(made, SCHEMA)), labels)
    rows = scored.collect()
    assert len(rows) == docs.count() + 1600 and all(0 <= r.toxicity <= 1 for r in rows)
    right = [(r.toxicity >= 0.5) == (r.doc_id % 4 == 3) for r in rows if (r.doc_id or 0) >= 3200]
    assert np.mean(right) > 0.97
    assert {r.toxicity for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} <= {0.5}


def test_language_identification(spark, docs):
    rng = random.Random(6)
    # Two invented languages with different letters after the vowels.
    made = [(i, prose(60, rng).replace("a", "ax" if i % 2 else "aq"), "xx" if i % 2 else "qq", None, None, None)
            for i in range(1000, 1400)]
    table = docs.where("doc_id > 6").withColumn("lang", F.lit(None).cast("string")).union(
        spark.createDataFrame(made, SCHEMA))
    told = language_id.identify(table, learn_from=F.col("doc_id") < 1300)
    held = [r for r in told.collect() if (r.doc_id or 0) >= 1300]
    assert np.mean([r.language.name == r.lang for r in held]) > 0.97
    nothing = language_id.identify(docs, learn_from=F.lit(False)).collect()
    assert len(nothing) == docs.count() and all(r.language == ("und", 0.0) for r in nothing)
    sure = {r.doc_id: r.language.name for r in language_id.identify(docs, F.lit(True)).collect()}
    assert {sure.get(i, "und") for i in (1, 2, 3, 11)} == {"und"}


def test_copies_are_drawn_once(spark):
    rng = random.Random(7)
    table = spark.createDataFrame([(prose(20, rng), "xx") for _ in range(50)] * 40, "text string, lang string")
    drawn = [r.text for r in language_id.sample_passages(table, per_language=1000).collect()]
    assert len(drawn) == len(set(drawn)) == 50


def test_language_model_scores(docs):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    rows = class_lm.score_texts(docs, held_out).collect()
    texts, counts = docs.collect(), {}
    for r in texts:
        if r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 7 != 2:
            for w in [*(w.lower() for w in words(r.text)), None]:
                counts[w] = counts.get(w, 0) + 1
    total, by_id = sum(counts.values()), {r.doc_id: r.text for r in texts}
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*(w.lower() for w in words(by_id[r.doc_id])), None]
        base = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (r.n_tokens, r.train_tokens) == (len(tokens), total)
        assert r.n_known == sum(t in counts for t in tokens)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_rare_words_take_the_class_of_their_neighbours(spark):
    rng = random.Random(8)
    # Invented words of two kinds that take turns; most are rare, and all end alike.
    def word(kind, rare):
        return f"{kind}{rng.randrange(3000) + 600 if rare else rng.randrange(600)}ing"
    rows = [(i, " ".join(word("ab"[j % 2], rng.random() < 0.3) for j in range(200))) for i in range(400)]
    a, b = ([word(kind, True) for _ in range(100)] for kind in "ab")
    rows += [(1000, " ".join(w for pair in zip(a, b) for w in pair)), (1001, " ".join(a + b))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in class_lm.score_texts(table, F.col("doc_id") >= 1000).collect()}
    assert scores[1000] > scores[1001] + 50
    looked_up = class_lm.score_texts(table, F.col("doc_id") >= 1000, local_words=100).collect()
    assert {r.doc_id: r.score for r in looked_up} == pytest.approx(scores)


def test_exchange_ends_where_no_single_move_gains():
    def f(x):
        return x * np.log(np.maximum(x, 1))

    def likelihood(classes):
        member = np.eye(4)[classes]
        n = member.T @ pairs @ member
        return f(n).sum() - f(n.sum(axis=0)).sum() - f(n.sum(axis=1)).sum()

    rng = np.random.default_rng(0)
    topic = rng.integers(0, 3, 25)  # words mostly follow words of their own topic
    pairs = rng.integers(0, 5, (26, 26)).astype(float)
    pairs[:25, :25] += 40 * (topic[:, None] == topic)
    classes = class_lm.exchange_classes(pairs, classes=3, sweeps=50)
    assert classes[25] == 3 and (classes[:25] < 3).all()
    assert likelihood(classes) > likelihood(class_lm.exchange_classes(pairs, classes=3, sweeps=0))
    for word in range(25):
        for other in range(3):
            moved = classes.copy()
            moved[word] = other
            assert likelihood(moved) <= likelihood(classes) + 1e-6
