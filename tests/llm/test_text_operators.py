"""Text operators on small invented tables that hold nulls, empty and long texts, ties and repeats."""

from __future__ import annotations

import hashlib
import io
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registrar.llm import (
    embedding_links,
    inputs,
    language_id,
    mixing,
    ngram_join,
    packing,
    quality_classifier,
    quality_rules,
    token_counts,
    token_files,
    web_archive,
)
from registrar.llm.components import components
from registrar.llm.encoding import TextEncoder, tokenizer_path

SYLLABLES = ["ta", "ri", "mon", "sel", "ku", "dor", "ven", "lim", "pa", "ost"]
SCHEMA = "doc_id long, text string, source string, lang string, n_tokens string, size string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]


def odd_rows() -> list[tuple]:
    """Made-up documents; the last two columns clash with the operators' own names."""
    rng = random.Random(3)
    base = prose(rng, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [
        None, "", "   ", "one", "One TWO", " ".join(base), " ".join(base).upper(), " ".join(near),
        "a  b\n\n c　d\t", "x<|endoftext|>y", "it's é́ 日本語 👍🏽", "z" * 3000,
        " ".join(prose(rng, 4000)), *(" ".join(prose(rng, n)) for n in range(30, 90)),
    ]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "xx", "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, " ".join(near), None, None, None, None), (7, "other text", "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3, "text")


@pytest.fixture(scope="module")
def definition():
    with open(tokenizer_path(None), encoding="utf-8") as file:
        return file.read()


def ids_of(definition, text):
    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


def test_tokens_equal_the_library(docs, definition):
    encode, count = TextEncoder(definition), token_counts.TokenCounter(definition)
    for _, text, *_ in odd_rows():
        ids = ids_of(definition, text)
        assert np.frombuffer(encode(text), "<u4").tolist() == ids
        assert count(text) == len(ids)
    found = token_counts.count_tokens(docs, limit=100).collect()
    assert len(found) == len(odd_rows())
    assert all(r.over_limit == (r.n_tokens > 100) for r in found)


def test_packing_places_every_id_once(docs, definition):
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=50)
    rows = packing.pack_documents(docs, limits, separator=0).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
    for held in places.values():
        assert len(held) <= 3 and sum(n for _, n in held) <= 50
        assert [o for o, _ in sorted(held)] == np.cumsum([0, *(n for _, n in sorted(held))])[:-1].tolist()
    assert sum(r.length for r in rows) == sum(len(ids_of(definition, t)) + 1 for _, t, *_ in odd_rows())
    whole = b"".join(part for _, part in sorted(pieces[12, len(ids_of(definition, odd_rows()[12][1])) + 1]))
    assert np.frombuffer(whole, "<u4").tolist() == [*ids_of(definition, odd_rows()[12][1]), 0]


def test_prompts_do_not_use_up_the_loss_limit(spark):
    """Made-up examples of a long prompt and a short answer; only the answer bears loss."""
    rows = [(i, "prompt " * 20, 4) for i in range(40)] + [(100, "all of it", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, answer int").coalesce(1)
    limits = packing.Limits(tokens=1000, segments=50, loss_tokens=20)
    answers, found = {i: n for i, _, n in rows}, defaultdict(list)
    for r in packing.pack_documents(table, limits, loss_tokens="answer").collect():
        unborne = r.doc_tokens - (answers[r.doc_id] or r.doc_tokens)
        found[r.sequence_id].append((r.length, max(0, r.start + r.length - max(r.start, unborne))))
    held = [tuple(map(sum, zip(*pieces))) for pieces in found.values()]
    assert all(length <= 1000 and loss <= 20 for length, loss in held)
    assert max(length for length, _ in held) > 20 and sum(loss for _, loss in held) >= 160


@pytest.mark.parametrize("planes", [token_files.BYTE_PLANES, token_files.BIT_PLANES])
def test_token_file_round_trip(planes):
    rng = np.random.default_rng(0)
    texts = [(i if i else None, rng.integers(0, 1 << 20, n, dtype="<u4").tobytes()) for i, n in enumerate([0, 7, 250, 1, 0, 99])]
    sink = io.BytesIO()
    sink.close, closed = lambda: None, sink.close
    writer = token_files.TokenFileWriter(sink, planes, block_ids=64)
    for doc_id, ids in texts:
        writer.add(doc_id, ids)
    writer.close()
    source = io.BytesIO(sink.getvalue())
    closed()

    class Sized(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    reader = token_files.TokenFileReader(Sized(source.getvalue()))
    assert [(d, i) for d, _, i in reader.documents()] == texts
    everything = b"".join(ids for _, ids in texts)
    assert reader.ids(60, 80) == everything[240:560]


def test_token_files_keep_order(docs, definition, tmp_path):
    stored = token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path / "ids"))).collect()
    stored.sort(key=lambda r: r.start)
    ids = [r.doc_id for r in stored]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r.start for r in stored] == np.cumsum([0, *(r.n_tokens for r in stored)])[:-1].tolist()
    expected = sorted(len(ids_of(definition, t)) + 1 for _, t, *_ in odd_rows())
    assert sorted(r.n_tokens for r in stored) == expected


def test_archive_round_trip(spark, tmp_path):
    long = "é<p>" * 5000
    pages = [(1, "http://a\nb", long), (5, None, long), (3, "u", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None), (None, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = web_archive.read_archives(web_archive.write_archives(table, str(tmp_path / "w")), size=4096).collect()
    last = {r.page_id: r for r in chunks if r.last}
    assert {i: r.refers_to for i, r in last.items()} == {1: 5, 3: 5, 5: None, 2: None, 4: None, 6: None, None: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert last[page_id].payload_bytes == len(payload)
        assert last[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
    data = b"".join(bytes(r.data) for r in sorted(chunks, key=lambda r: r.chunk) if r.page_id == 5)
    assert data == long.encode() and sum(r.page_id == 5 for r in chunks) > 1


def test_rules_keep_prose_in_any_order(docs):
    profile = quality_rules.TextProfile("a b c a b c\n#x\n#x\n \n")
    assert (profile.n_words, profile.word_chars, profile.n_symbols) == (8, 10, 2)
    assert (profile.n_dup_lines, profile.n_repeat_words) == (1, 6)
    cascade = quality_rules.cascade_for(docs)
    assert {r.name for r in cascade} == {r.name for r in quality_rules.RULES}
    kept = quality_rules.keep_good(docs)
    expected = [t for _, t, *_ in odd_rows() if quality_rules.rejected_by(quality_rules.RULES, quality_rules.TextProfile(t)) is None]
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(expected)


def test_cascade_prefers_cheap_rejections():
    rules = [quality_rules.Rule(name, lambda t: False) for name in ("dear", "cheap", "idle")]
    # Texts by rules by (cost, rejected).
    measures = np.array([[[90, 1], [10, 1], [1, 0]], [[90, 1], [10, 0], [1, 0]]])
    assert [r.name for r in quality_rules.order_rules(rules, measures)] == ["cheap", "dear", "idle"]


def similar_by_force(rows, width, per_cent):
    """Each row's set size and the smallest id of its group, by comparing all pairs."""
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= per_cent * len(one | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (doc_id, *_), g in zip(rows, group):
        if doc_id is not None:
            smallest[g] = min(smallest.get(g, doc_id), doc_id)
    return sorted((repr(r[0]), len(s), smallest.get(g)) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("width,per_cent,part", [(3, 90, 256), (5, 80, 256), (2, 70, 4)])
def test_ngram_groups_equal_all_pairs(spark, monkeypatch, width, per_cent, part):
    """The last case splits its search groups into parts."""
    monkeypatch.setattr(ngram_join, "PART", part)
    rng = random.Random(5)
    base = prose(rng, 60)
    family = [(100 + i, " ".join("edit" + str(i) if rng.random() < 0.05 else w for w in base)) for i in range(25)]
    rows = [(r[0], r[1]) for r in odd_rows()] + family
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.similar_documents(table, width, per_cent).collect()
    assert sorted((repr(r.doc_id), r.n_shingles, r.component_id) for r in found) == similar_by_force(rows, width, per_cent)


def test_only_near_copies_are_searched_for(spark):
    """Every three words of these made-up texts occur in many others, but only two texts are near copies."""
    rng = random.Random(8)
    texts = [rng.choices("abcdefghijkl", k=120) for _ in range(400)]
    texts.append([*texts[0][:60], "z", *texts[0][61:]])
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sketches = ngram_join.sketch_documents(table, 3, 90)
    chosen, _ = ngram_join.search_members(sketches)
    found = chosen.join(sketches, "node").select("doc_id").collect()
    assert {r.doc_id for r in found} == {0, 400}


def test_many_copies_of_one_text_are_sent_to_few_searches(spark, monkeypatch):
    """Most of these made-up copies of one text are too different from each other to be linked."""
    monkeypatch.setattr(ngram_join, "PART", 8)
    monkeypatch.setattr(ngram_join, "REFERENCES", 8)
    rng = random.Random(3)
    base, copies = prose(rng, 150), []
    for number in range(120):
        again = number % 10 == 9
        words = list(copies[-1] if again else base)
        for change in range(1 if again else 4):
            words[rng.randrange(len(words))] = f"new{number}x{change}"
        copies.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(copies)]
    sent = []

    def save(df, purpose):
        saved = inputs.save(df, purpose)
        if purpose == "routes":
            sent.append(saved.count())
        return saved

    monkeypatch.setattr(ngram_join, "save", save)
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert sorted((repr(r.doc_id), r.n_shingles, r.component_id) for r in found) == similar_by_force(rows, 5, 80)
    assert max(sent) < 100 * len(rows)


def test_one_text_stays_per_group(docs):
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert sum(d in (5, 6, 7) and t != "other text" for d, t in found) == 1
    assert {0, 1, 2, 3, 4, 7} <= {d for d, _ in found} and None not in {d for d, _ in found}


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(40)] + [(90, 80), (80, 90), (70, 70)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 41)} | {(90, 80)}


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    """Small leaves and parts, so that the trees split and large leaves are compared in parts."""
    monkeypatch.setattr(embedding_links, "LEAF", 64)
    monkeypatch.setattr(embedding_links, "PART", 80)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((12, 16))
    vectors = np.concatenate([centres[rng.integers(0, 12, 300)] + 0.15 * rng.standard_normal((300, 16)), rng.standard_normal((100, 16))])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    bad = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None), (904, [1.0], 1), (905, [None] + [1.0] * 15, 0)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    found = {r.vec_id: r for r in embedding_links.link_vectors(table).collect()}
    counts = np.array([found[i].n_links for i in range(400)])
    true = linked.sum(axis=1) - 1
    assert (counts <= true).all() and counts.sum() >= 0.95 * true.sum() > 0
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, *_ in bad)


def test_large_groups_of_near_copies_stay_linked(spark, monkeypatch):
    """A third of the made-up vectors are noisy copies of one, and the others need many splits."""
    monkeypatch.setattr(embedding_links, "LEAF", 8)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((2400, 64))
    vectors[:800] = vectors[0] + 0.2 * rng.standard_normal((800, 64))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embedding_links.link_vectors(table).collect()}
    true = (units @ units.T >= 0.93).sum(axis=1) - 1
    counts = np.array([found[i] for i in range(2400)])
    assert (counts <= true).all() and counts.sum() >= 0.999 * true.sum() > 0


def test_vectors_of_every_length_are_linked(spark, monkeypatch):
    """Made-up vectors in pairs; the shorter ones and their label are fewer."""
    monkeypatch.setattr(embedding_links, "LEAF", 16)
    rng = np.random.default_rng(7)
    rows = []
    for size, label, pairs in ((24, 1, 60), (12, 2, 30), (12, 1, 20), (3, 3, 1)):
        for vector in rng.standard_normal((pairs, size)):
            rows += [(len(rows) + i, (vector * (1 + i)).tolist(), label) for i in range(2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embedding_links.link_vectors(table).collect()
    assert len(found) == len(rows)
    assert all(r.n_links >= 1 and r.component_id <= r.vec_id - r.vec_id % 2 for r in found)


def test_mix_meets_targets(spark, docs):
    found = mixing.mix(docs).select("doc.*", F.struct("size", "source_size", "target", "taken").alias("mix")).collect()
    assert len(found) == len(odd_rows())
    taken, target = defaultdict(int), {}
    for r in found:
        assert r.mix["size"] == len((r.text or "").encode().split())
        assert 0 <= r.mix["taken"] <= 3 * r.mix["size"]
        taken[r.source] += r.mix["taken"]
        target[r.source] = r.mix["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.mix["size"] for r in found))
    again = mixing.mix(docs.repartition(5)).select("doc.doc_id", "taken").collect()
    assert sorted(map(repr, again)) == sorted(repr(r) for r in mixing.mix(docs).select("doc.doc_id", "taken").collect())
    assert mixing.mixed_rows(docs).columns == docs.columns


def test_samples_keep_to_their_chances(spark):
    """60 sources of the same lengths are as many draws of one sample."""
    lengths = [1, 2, 5, 10, 20, 40, 40, 80, 100, 900] * 20
    rows = [(s * 1000 + n, f"s{s}", "w " * words) for s in range(60) for n, words in enumerate(lengths)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix(table, weights=(1,), share=0.9).select("size", "target", "chance", "taken").collect()
    drawn = {n: [r for r in found if r.size == n] for n in set(lengths)}
    assert all(abs(r.target - 0.9 * sum(lengths)) < 1e-6 for r in found)
    assert all(r.chance == 1 and r.taken == 900 for r in drawn[900])
    for length, rows in drawn.items():
        share = sum(r.taken for r in rows) / length / len(rows)
        assert abs(share - rows[0].chance) < 0.05, length
    expected = sum(r.chance * r.size for r in found) / 60
    assert abs(expected - 0.9 * sum(lengths)) < 1


def test_shares_stop_at_the_ceiling(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    target = {r.source: r.target for r in mixing.share_out(sources, (5, 2, 1), 1.0, 3).collect()}
    assert target == {"a": 30.0, "b": pytest.approx(1980 * 2 / 3), None: pytest.approx(1980 / 3)}


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    other = ["шка", "ово", "при", "мос"]
    rows = [(i, " ".join(prose(rng, 30)), "xx") for i in range(60)]
    rows += [(100 + i, " ".join("".join(rng.choices(other, k=3)) for _ in range(30)), "yy") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(None, None, None), (1, "", None), (2, "12 !", None)], table.schema)
    tested = table.where("doc_id % 2 = 1").union(odd)
    found = tested.select("lang", language_id.language(spark, tested["text"], model).alias("p")).collect()
    assert all(r.p["lang"] == (r.lang or "und") and 0 <= r.p["score"] <= 1 for r in found)


def test_rare_languages_are_learned(spark):
    """250 made-up languages with words of their own, and one with far more text than all others."""
    rng = random.Random(4)
    words = {f"l{i:03}": [chr(0x4E00 + 20 * i + j) * 2 for j in range(20)] for i in range(250)}
    rows = [(i, " ".join(rng.choices(own, k=12)), lang) for i, (lang, own) in enumerate(words.items())]
    rows += [(1000 + i, " ".join(prose(rng, 200)), "xx") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table, terms=500)
    identify = language_id.Identifier(model)
    assert len(model.languages) == 251
    assert all(identify(text)[0] == lang for _, text, lang in rows)


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(2)
    texts = [prose(rng, 60) for _ in range(120)]
    rows = [(i, " ".join(w + "!!" * (i % 3 == 0) for w in words)) for i, words in enumerate(texts)]
    table = spark.createDataFrame([*rows, (500, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(80)] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = quality_classifier.train(table, labels)
    assert all((model.score(t) >= 0.5) == (i % 3 > 0) for i, t in rows[80:])
    assert 0 <= model.score(None) == model.score("") <= 1
    assert quality_classifier.keep_predicted(table, labels).columns == table.columns


def test_empty_tables(spark, tmp_path):
    """Operators accept tables without rows and return none."""
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        token_counts.count_tokens(docs),
        docs.select(language_id.language(spark, docs["text"], language_id.train(docs))),
        packing.pack_documents(docs),
        quality_rules.keep_good(docs),
        ngram_join.similar_documents(docs),
        ngram_join.keep_one_per_group(docs),
        embedding_links.link_vectors(vectors),
        quality_classifier.keep_predicted(docs, labels),
        token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path / "t"))),
        web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path / "w"))),
        mixing.mixed_rows(docs),
    ):
        assert result.count() == 0
