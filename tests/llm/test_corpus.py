"""The corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import backoff_lm, blocks, embedding_dedup, license_scan, minhash_dedup, packing, quality_rules, sharding, source_mix, substring_dedup, url_examples, url_filter
from shelfcast.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_words long, slot string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: fresh words, shared passages, copies, near copies, and odd cases."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefgé") for _ in range(draw.randint(1, 12)))
    passage = [word() for _ in range(60)]
    rows = []
    for i in range(60):
        own = [word() for _ in range(draw.randint(30, 200))]
        if i % 4 == 0:
            own[10:10] = passage[: draw.randint(19, 60)]
        rows.append(" ".join(own))
    rows += [rows[3], rows[3], rows[5].replace(" ", "  ", 3) + "\n", rows[7] + " end", "", None, " \t\n", "one", "One two", "a " * 3000, "x" * 5000]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 5, "clash") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _repeats(texts: list[tuple], size: int) -> dict:
    first, out = {}, {}
    words = {r[0]: (r[1] or "").encode().split() for r in texts}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][i : i + size]), (d, i))
    for d, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            if first[tuple(w[i : i + size])] != (d, i):
                gone[i : i + size] = [True] * size
        out[d] = len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()
    return out


def test_repeated_passages_match_brute_force(docs, texts, nothing):
    kept = substring_dedup.remove_repeated_passages(docs, window=20, keep_spacing=False)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in kept.collect()} == _repeats(texts, 20)
    spaced = substring_dedup.remove_repeated_passages(docs, window=20).where("n_removed = 0").select("doc_id", "text").collect()
    assert all(r.text == texts[r.doc_id][1] for r in spaced)
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_near_duplicates_match_exact_similarity(docs, texts, nothing):
    def shingles(text, k=3):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()

    sets = {r[0]: shingles(r[1]) for r in texts}
    component = dict.fromkeys(sets)
    for d in sorted(sets):
        component[d] = min([d, *(component[e] for e in sets if e < d and sets[e] and 100 * len(sets[d] & sets[e]) >= 85 * len(sets[d] | sets[e]))])
    found = minhash_dedup.near_duplicate_components(docs, size=3, threshold=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {d: (len(s), component[d], component[d] == d) for d, s in sets.items()}
    assert minhash_dedup.near_duplicate_components(nothing).count() == 0


def test_a_large_group_of_near_copies_is_joined_exactly(spark):
    """Copies with one word dropped each: many are similar to each other only through others."""
    draw = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        gone = set(draw.sample(range(60), draw.choice([0, 1, 2, 3])))
        rows.append((i + 1, " ".join(w for k, w in enumerate(base) if k not in gone)))
    sets = {d: {tuple(t.split()[i : i + 3]) for i in range(len(t.split()) - 2)} for d, t in rows}
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    found = minhash_dedup.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), size=3, threshold=0.85)
    assert {r.doc_id: r.component_id for r in found.collect()} == label


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_match_a_plain_model_that_adds_up_to_one(spark, order):
    draw = random.Random(5)
    texts = [(i, " ".join(draw.choice("abcdefghijklmnop"[: 2 + i % 15]) for _ in range(12))) for i in range(60)]
    texts += [(61, "q"), (62, "r s"), (100, "a b unseen a p"), (101, ""), (102, "q q q"), (103, "a a a b c d b a c a b")]
    tokens = {d: [*["<s>"] * (order - 1), *t.split(), "</s>"] for d, t in texts}
    sequences = [Counter() for _ in range(order)]
    for d in (d for d in tokens if d < 100):
        for i in range(order - 1, len(tokens[d])):
            for k in range(order):
                sequences[k][tuple(tokens[d][i - k : i + 1])] += 1
    discounts = [backoff_lm.discounted_counts(np.array([sum(c == r for c in n.values()) for r in range(1, 7)])) for n in sequences]
    less = lambda c, k: c if c > 5 else discounts[k][c]
    single = {w: c for (w,), c in sequences[0].items()}
    total = sum(single.values())
    lost = total - sum(less(c, 0) for c in single.values())
    below = {w: less(c, 0) / total for w, c in single.items()} | {None: lost / total}

    @cache
    def after(context: tuple) -> dict:
        """Probability of each known word, and of any other (None), after a context."""
        if not context:
            return below
        lower, k = after(context[1:]), len(context)
        seen = {s[-1]: c for s, c in sequences[k].items() if s[:-1] == context}
        if not seen:
            return lower
        own = sum(seen.values())
        left = own - sum(less(c, k) for c in seen.values())
        own, left = (own, left) if left else (own + 1, 1)
        alpha = left / own / (1 - sum(lower[w] for w in seen))
        return {w: less(seen[w], k) / own if w in seen else alpha * p for w, p in lower.items()}

    scores = backoff_lm.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") < 100, order=order)
    for r in scores.collect():
        words = tokens[r.doc_id]
        models = [after(tuple(words[i - order + 1 : i])) for i in range(order - 1, len(words))]
        assert all(abs(sum(m.values()) - 1) < 1e-9 for m in models)
        words = words[order - 1 :]
        assert math.isclose(r.score, sum(math.log10(m[w if w in single else None]) for m, w in zip(models, words)), rel_tol=1e-9)
        base = sum(math.log10((single.get(w, 0) + 0.1) / (total + 0.1 * (len(single) + 1))) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in single for w in words), total)


def test_document_likelihood_sees_two_words_of_context(spark, tmp_path):
    held_out = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    texts = [(i, ("a x b", "c x d")[i % 2]) for i in range(1000, 1200)] + list(zip(held_out, ["a x b", "a x d"]))
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    score = {r.doc_id: r.score for r in backoff_lm.document_likelihood(spark, str(tmp_path)).collect()}
    assert score[held_out[0]] > score[held_out[1]] + 1


def test_answers_are_alike_in_parts_of_a_range(spark, monkeypatch):
    draw = np.random.default_rng(3)
    asked = {b: np.unique(draw.integers(0, 3000, 900).astype(np.uint64) << np.uint64(50)) for b in range(5)}
    rows = spark.createDataFrame([r for b, keys in asked.items() for r in blocks.requests(b, 3, keys, np.full(len(keys), b))], blocks.REQUEST)
    sums = lambda keys, group, of, values: [np.bincount(group, weights=values)[group].astype(np.int64)]
    distinct = lambda keys, group, of, values: np.array([group[-1] + 1])
    want = Counter()
    for b, keys in asked.items():
        want.update({k: b for k in keys.tolist()})
    for size in (1 << 20, 100):
        monkeypatch.setattr(blocks, "PART_ENTRIES", size)
        answered = blocks.answer(rows, sums, distinct).toPandas()
        for b, keys in asked.items():
            assert blocks.answers_in_order(answered[answered["block"] == b], "q")[0].tolist() == [want[k] for k in keys.tolist()]
        assert sum(blocks.load(x)[0][0] for x in answered[answered["block"] == -1]["body"]) == len(want)


@pytest.mark.parametrize("bits", [2, 12, 64])
@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_distinct_keys_match_a_plain_search(bits, n):
    """Keys of few bits differ only where their places are packed."""
    draw = np.random.default_rng(1)
    keys = draw.integers(0, 1 << bits, n, dtype=np.uint64) if bits < 64 else draw.integers(0, 1 << 63, n // 2 + 1, dtype=np.uint64).repeat(2)[:n]
    draw.shuffle(keys)
    for got, want in zip(blocks.distinct_keys(keys), np.unique(keys, return_index=True, return_inverse=True), strict=True):
        assert got.tolist() == want.tolist()


def test_total_counts_pass_32_bits():
    times = np.array([2**32 - 1, 2, 7], dtype=np.uint32)
    count, owned = backoff_lm.total_counts(np.array([5, 5, 9], dtype=np.uint64), np.array([0, 0, 1]), np.array([0, 1, 0]), times)
    assert count.tolist() == [2**32 + 1, 2**32 + 1, 7] and owned.tolist() == [True, False, True]


def test_discounts_lie_between_zero_and_the_count():
    for counts in ([100, 40, 20, 12, 8, 6], [5, 0, 0, 0, 0, 0], [0] * 6, [1, 9, 1, 9, 1, 9]):
        out = backoff_lm.discounted_counts(np.array(counts))
        assert all(0 < out[r] <= r for r in range(1, 6))


def test_language_model_handles_odd_texts(docs, nothing, texts):
    rows = backoff_lm.score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {r[0]: len((r[1] or "").split()) + 1 for r in texts}
    assert backoff_lm.score_texts(nothing, F.lit(True)).count() == 0


def test_similar_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((20, 8))
    x = np.concatenate([base, base[:5], base[0] + 0.1 * draw.standard_normal((40, 8))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [])]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.array([label[near[i]].min() for i in range(len(x))])
    want = {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(len(x))} | {i: (0, i) for i in range(900, 905)}
    found = embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == want


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(41)}


def test_licence_expressions():
    assert license_scan.evaluate("MIT OR (GPL-3.0-only AND Apache-2.0)") == (["mit", "gpl", "apache"], 0.2)
    assert license_scan.evaluate("GPL-2.0-only WITH Classpath-exception-2.0") == (["gpl"], 0.4)
    assert license_scan.evaluate("") == ([], 0.0) and license_scan.evaluate(") MIT") == ([], 0.0)
    assert license_scan.evaluate("((MIT AND")[0] == ["mit"]


def test_licence_places(spark, nothing):
    text = "MIT-License, under the mit license. GNU General Public License\nSPDX-License-Identifier: MPL-2.0\nsubmit license"
    rows = license_scan.find_licences(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), license_scan.PHRASES, license_scan.NOTICES)
    one, two = sorted(rows.collect())
    assert (one.n_base, one.first_word, one.last_word, one.labels) == (3, 0, 6, ["gpl", "mit", "mpl"])
    assert tuple(two)[1:5] == (0, 0, None, None) and two.score == 0
    assert license_scan.find_licences(nothing, license_scan.PHRASES, {}).count() == 0


def test_mix_meets_its_targets(docs, nothing, texts):
    sized = docs.select("doc_id", "source", source_mix.n_words().alias("size"), source_mix.draw().alias("draw"))
    rows = source_mix.with_copies(sized, source_mix.mixing_plan(sized)).collect()
    taken, target = {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies + r.part
        target[r.source] = r.target
        assert r.size * r.copies + r.part <= 2 * r.size
    assert len(rows) == len(texts) and all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(source_mix.n_words())).first()[0] == sum(taken.values())
    assert source_mix.mix_sources(nothing).count() == 0


def test_cutoffs_keep_their_bound(spark, docs, nothing):
    rows = [(i, 100, 500, 400 if i % 5 == 0 else i % 3, 0, 0, 10, 5, 400, "en") for i in range(5000)]
    counted = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{c} long" for c in quality_rules.COUNTS) + ", lang string")
    labels = counted.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    cutoffs = quality_rules.learn_cutoffs(counted, labels, "lang")
    assert list(cutoffs) == ["symbols"]
    assert {r.doc_id % 5 == 0 for r in counted.where(~quality_rules.passes(cutoffs, "lang")).collect()} == {True}
    assert quality_rules.learn_cutoffs(counted, labels.limit(100), "lang") == {}
    assert quality_rules.keep_good_documents(docs, labels).columns == docs.columns
    assert quality_rules.keep_good_documents(nothing, labels).count() == 0


def _text_counts(text: str) -> tuple:
    words = text.encode().translate(bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))).split(b" ")
    words = [w for w in words if w]
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        repeated_lines += bool(line.strip(" \t\v\f\r")) and line in seen
        seen.add(line)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(again)


def test_text_counts_match_plain_python(spark, docs, texts):
    draw = random.Random(12)
    lines = ["a b c d e", "é # x\u00a0y", "", " ", "a b", "<b>|$%&*", "\tx\x0b"]
    rows = texts + [(1000 + i, "\n".join(draw.choice(lines) for _ in range(draw.randrange(12))), "en", "s", 1, "") for i in range(300)]
    counted = quality_rules.with_text_counts(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS[:5]) for r in counted} == {r[0]: _text_counts(r[1] or "") for r in rows}


def test_tables_of_empty_texts_are_counted_and_judged(spark):
    empty = spark.createDataFrame([(1, None, "en"), (2, "", None), (2, "", None)], "doc_id long, text string, lang string").coalesce(1)
    assert [tuple(r[c] for c in quality_rules.COUNTS) for r in quality_rules.with_text_counts(empty).collect()] == [(0,) * 8] * 3
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert quality_rules.keep_good_documents(empty, labels).count() == 0


def test_repeated_rows_of_a_document_are_one_label(spark):
    rows = [(i, 100, 500, 400 if i % 5 == 0 else 0, 0, 0, 10, 5, 400, "en") for i in range(60)] * 50
    counted = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{c} long" for c in quality_rules.COUNTS) + ", lang string")
    labels = counted.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    assert quality_rules.learn_cutoffs(counted, labels, "lang") == {}


def test_small_strata_and_documents_without_one_get_cutoffs(spark):
    rows = [(i, 100, 500, 400 if i % 5 == 0 else i % 3, 0, 0, 10, 5, 400, (None, "de", "fr")[i % 3]) for i in range(1200)]
    counted = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{c} long" for c in quality_rules.COUNTS) + ", lang string")
    labels = counted.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    cutoffs = quality_rules.learn_cutoffs(counted, labels, "lang")
    assert set(cutoffs["symbols"]) == {None, "de", "fr"}
    rejected = {r.doc_id for r in counted.where(~quality_rules.passes(cutoffs, "lang")).collect()}
    assert rejected == set(range(0, 1200, 5))


def test_shuffle_is_a_permutation_that_can_be_inverted():
    for n in (1, 2, 5, 64, 1000, 1025):
        places = sharding.place_of(np.arange(n), n, seed=4)
        assert sorted(places) == list(range(n)) and (sharding.number_at(places, n, seed=4) == np.arange(n)).all()


def test_shards_differ_by_one_at_most(docs, nothing, texts):
    slots: dict[int, list[int]] = {}
    for r in sharding.assign_shards(docs, 7, ["doc_id"]).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(nothing, 7, ["doc_id"]).count() == 0


def test_packing_is_a_round_trip(docs, nothing, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = {}, {}
    for r in packing.pack_documents(docs, path).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for row in texts:
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[row[0]])), "<u4").tolist()
        assert ids == [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
    for parts in map(sorted, sequences.values()):
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert packing.pack_documents(nothing, path).count() == 0


def test_markers_of_the_tokenizer_in_a_text_are_its_own_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["<|endoftext|>", "a <|endoftext|> b", "a<|endoftext|>b <|endoftext|", " <|endoftext|><|endoftext|>  x", "<| endoftext|>"]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).orderBy("doc_id", "start").collect()
    ids = {}
    for r in rows:
        ids[r.doc_id] = ids.get(r.doc_id, []) + np.frombuffer(bytes(r.ids), "<u4").tolist()
    assert ids == {i: [*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_new_words_go_through_the_tokenizer_in_parts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words, plain, sizes = packing.WordTokenizer(path), Tokenizer.from_file(path), []

    class Counted:
        encode_batch = staticmethod(plain.encode_batch)

        def encode(self, text, **options):
            sizes.append(len(text.split()))
            return plain.encode(text, **options)

    words.tokenizer = Counted()
    text = " ".join(f"é{i}x" for i in range(20_000))  # made-up words, all different
    ids, begins = words.encode(pa.array([text, None, text[:50]]), 0)
    assert ids[: begins[1]].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]
    assert ids[begins[2] :].tolist() == [*plain.encode(text[:50], add_special_tokens=False).ids, 0]
    assert max(sizes) < 5_000 and sum(sizes) < 20_010


def test_url_rules_and_learnt_verdicts(spark):
    urls = ["http://A.example.org/es/x", "https://org/es/", "http://example.org/en/12?x", "ftp://shop.com/de/1#t", "http://com/fr/", None, "no url", "http://x.net?q=/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    labelled = spark.createDataFrame([(f"http://{'bad' if i % 2 else 'good'}{i}.net/{i}", float(i % 2)) for i in range(200)], "url string, label double")
    out = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.RULES, labelled).collect()}
    assert [out[i].rule for i in range(8)] == ["example.org/es/", "org/", "example.org/en/1", "com/de/", "com/fr/", None, None, None]
    assert (out[7].host, out[7].path, out[5].host, out[6].path) == ("x.net", "", "", "")
    more = spark.createDataFrame([(0, "http://bad777.net/7"), (1, "http://good778.net/8")], "page_id int, url string")
    assert [r.verdict for r in sorted(url_filter.judge_urls(more, [], labelled).select("page_id", "verdict").collect())] == ["block", "allow"]
    assert {r.verdict for r in url_filter.judge_urls(pages, [], labelled.limit(0)).collect()} == {"allow"}


def test_learnt_verdicts_hold_for_sites_left_out_of_the_examples(spark):
    sites = lambda kept: spark.createDataFrame([x for i, x in enumerate(url_examples.labelled_urls()) if (i // 6 % 4 != 0) == kept], "url string, label double")
    judged = url_filter.judge_urls(sites(False), [], sites(True)).groupBy("label", "verdict").count().collect()
    n = {(r.label, r.verdict): r["count"] for r in judged}
    assert n[1, "block"] + n[0, "allow"] > 0.8 * sum(n.values())
    assert n[0, "allow"] > 0.9 * (n[0, "allow"] + n.get((0, "block"), 0))


def test_pages_that_no_rule_covers_are_judged_by_the_examples(spark, tmp_path):
    urls = ["http://www.quiet-harbour.com/en/5", "http://quiet-harbour.net/de/5", "http://quiet-harbour.net/es/5", "http://royal-casino-slots.net/fr/5"]
    spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = url_filter.page_verdicts(spark, str(tmp_path)).collect()
    assert [r.verdict for r in sorted(rows)] == ["allow", "allow", "allow", "block"]
