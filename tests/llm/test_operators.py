"""The corpus operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelcast.llm import (
    components, decontaminate, jaccard_join, language_id, line_dedup, packing, quality_model, quality_rules, sharding, texts,
    toxicity, url_filter,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = "doc_id long, text string, document string, n_words int"


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice(["ka", "lo", "mi", "té", "ru", "n"]) for _ in range(chance.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, repeated rows, nulls, empty and one-word texts, and columns named like results."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    rows = [(k, prose(k + 10, 40 + k)) for k in range(12)]
    rows += [(20, base), (21, base), (22, " ".join(near)), (22, " ".join(near)), (23, base + "\n" + prose(99, 70)), (30, None), (31, ""), (32, "Ok"), (33, " \n\t"), (None, prose(5, 60)), (34, "word " * 3000)]
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], ODD).repartition(3).cache()


def test_word_hashes_depend_on_the_word_alone():
    batch = pa.array(["Ab c", None, "", "c,ab!é", "é"])
    (part,) = texts.slices(batch)
    found = texts.words(part, texts.byte_classes("alnum", fold_case=True))
    assert found.row.tolist() == [0, 0, 3, 3, 3, 4]
    a, c, c2, a2, e, e2 = found.hash.tolist()
    assert (a, c, e) == (a2, c2, e2) and len({a, c, e}) == 3


def test_benchmark_words_match_brute_force(spark, corpus):
    tests = [(1, " ".join(prose(10, 40).upper().split()[5:20])), (2, "Ok"), (3, None), (4, "word word"), (4, "word word"), (5, "...")]
    benchmark = spark.createDataFrame(tests, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for item, text in tests:
        own = words(text)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(str(item))
    for bytes_at_once in (decontaminate.ITEM_BYTES, 60):  # one pass, and several
        marked = decontaminate.find_benchmark_words(corpus, benchmark, item_bytes=bytes_at_once)
        for row in marked.collect():
            own, hit, items = words(row.document.text), set(), set()
            for size in {len(w) for w in windows}:
                for k in range(len(own) - size + 1):
                    if (found := windows.get(tuple(own[k : k + size]))) is not None:
                        hit |= set(range(k, k + size))
                        items |= found
            assert row.n_words == len(own) and row["items"] == sorted(items)
            assert {k for run in row.hits for k in range(run.start, run.end)} == hit
    clean = decontaminate.remove_hits(marked)
    again = decontaminate.find_benchmark_words(clean.drop("was_clean"), benchmark.where("item_id = 1"))
    assert again.where(F.size("hits") > 0).isEmpty()
    assert decontaminate.find_benchmark_words(corpus, benchmark.limit(0)).where(F.size("hits") > 0).isEmpty()


def test_only_the_benchmark_passage_is_cut_in_any_script(spark, tmp_path):
    """Made-up texts: what stands around the passage stays, whatever its letters; nothing stays of the passage alone."""
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    around = {1: "Это чистый текст. ", 2: "这是干净的文字。 ", 3: "هذا نص نظيف ", 4: "clean text ", 5: "... _ "}
    docs = spark.createDataFrame([(k, t + item, 0) for k, t in around.items()], "doc_id long, text string, n_chars int")
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.unseen_tests(spark, docs, str(tmp_path)).collect()}
    assert left == {k: (around[k], len(around[k])) for k in (1, 2, 3, 4)}


def test_shards_hold_every_row_once_in_random_order(spark, corpus):
    dealt = sharding.shuffle_into_shards(corpus, 3, bucket_bytes=500).cache()
    rows = dealt.collect()
    assert Counter((r.document.doc_id, r.document.text) for r in rows) == Counter((r.doc_id, r.text) for r in corpus.collect())
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    ids = spark.range(2000).select("id", sharding.shard_of(F.col("id"), 5).alias("a"), sharding.shard_of(F.col("id"), 6).alias("b"))
    assert ids.where("a <> b and b <> 5").isEmpty() and 200 < ids.where("b = 5").count() < 470
    assert sharding.shuffle_into_shards(corpus.limit(0), 3).isEmpty()


def test_text_counts_match_brute_force(corpus):
    for row in quality_rules.text_counts(corpus).collect():
        text = row.document.text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(own[k : k + 3]) for k in range(len(own) - 2)]
        often = Counter(triples)
        repeated = {k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_rule_order_never_changes_the_verdict(corpus):
    counted = quality_rules.text_counts(corpus)
    rules = quality_rules.standard_rules()
    kept = lambda some: sorted((str(r.document.doc_id), r.kept) for r in quality_rules.filter_by_rules(counted, some).collect())
    assert kept(rules) == kept(dict(reversed(rules.items())))


def test_blocks_reach_aliases_and_explicit_allows_win(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.bad/x"), (2, "https://b.io/1"), (3, "http://c.io/2?utm_source=q"), (4, "no address"), (5, None), (6, "http://d.io/"), (7, "http://good.bad/y"), (2, "https://b.io/1")],
        "page_id long, url string",
    )
    links = spark.createDataFrame([("https://b.io/1", "http://a.bad/x"), ("http://c.io/2", "http://b.io/1"), ("http://d.io", "http://a.bad/z"), ("http://d.io", "http://good.bad/y")], "source string, target string")
    rules = [url_filter.Rule("block", "bad", "/"), url_filter.Rule("allow", "good.bad", "/")]
    found = {r.document.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, links, rules).collect()}
    assert found == {1: ("bad/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: ("good.bad/", "allow")}


def test_pages_that_differ_in_an_id_are_no_aliases(spark):
    urls = ["http://c.io/view?id=1", "http://c.io/view?id=2", "http://www.c.io/view?utm_source=a&id=1&fbclid=b#c", "http://c.io/view", "http://c.io/view?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    links = spark.createDataFrame([(urls[0], "http://a.bad/x")], "source string, target string")
    found = url_filter.judge_urls(pages, links, [url_filter.Rule("block", "bad", "/")])
    assert {r.document.page_id for r in found.where("verdict = 'block'").collect()} == {0, 2}


def test_links_of_pages_are_found_in_any_form(spark):
    """Made-up pages: relative targets, attributes in any order, entities, and tags that are no links."""
    page = "http://a.io/en/x?q"
    html = {
        '<link rel="canonical" href="/de/x">': "http://a.io/de/x",
        "<LINK HREF='//b.io/x' data-a='>' REL='nofollow canonical'/>": "http://b.io/x",
        "<link rel=canonical href=../de/./y>": "http://a.io/de/y",
        '<link href="z" rel="canonical">': "http://a.io/en/z",
        '<link rel="canonical" href="?id=1&amp;p=2">': "http://a.io/en/x?id=1&p=2",
        '<base href="/fr/"><link rel="canonical" href="z">': "http://a.io/fr/z",
        """<meta content="0; URL='https://c.io/1'" http-equiv="refresh">""": "https://c.io/1",
        '<meta http-equiv=refresh content="5;url=/2">': "http://a.io/2",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="/canonical.css"><meta name="refresh" content="0;url=/no">': None,
        '<link rel="canonical" href="mailto:x@a.io">': None,
    }
    pages = spark.createDataFrame([(page, h) for h in html] + [("no address", next(iter(html))), (None, None)], "url string, html string")
    found = [tuple(r) for r in url_filter.page_links(pages).collect()]
    assert sorted(found) == sorted((page, target) for target in html.values() if target)


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(1, k) for k in range(2, 30)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**{k: 100 for k in range(100, 141)}, **{k: 1 for k in range(1, 30)}}


def test_repeated_passages_stay_only_in_the_first_place(spark):
    passage, short, tail = prose(1, 60), prose(2, 8), prose(3, 12)
    shouted = re.sub("[a-z]", lambda m: m[0].upper(), passage)
    rows = [(1, f"{prose(4, 30)}\n{passage}\n{tail}"), (2, f"{short}\n{passage}\n{tail}\n{prose(5, 20)}"), (3, f"{short}\n{prose(6, 55)}"), (4, f"{short}\n\n{shouted}"), (5, None), (6, ""), (7, passage), (7, passage)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    left = {r.document.doc_id: (r.text, r.n_removed, r.sources) for r in found.collect()}
    assert left[2] == (f"{short}\n{prose(5, 20)}", 2, [1])
    assert left[4] == ("", 3, [1, 2])  # the second document has the same line before the passage
    assert left[7] == ("", 1, [1])
    assert all(left[k][0] == dict(rows)[k] for k in (1, 3, 5, 6))


def test_repeated_passages_match_brute_force(spark):
    """Made-up texts from few lines, so that selected lines often stand first outside the passage they were selected in."""
    chance = random.Random(8)
    pool = [prose(k, chance.randint(1, 5)) for k in range(60)]
    passages = [chance.choices(pool, k=chance.randint(2, 8)) for _ in range(12)]
    rows = []
    for key in range(80):
        parts = [chance.choice(passages) if chance.random() < 0.6 else chance.choices(pool, k=3) for _ in range(chance.randint(1, 4))]
        rows.append((key, "\n".join(line for part in parts for line in part)))
    split = {key: text.split("\n") for key, text in rows}
    seen, gone = {}, {key: set() for key in split}
    for key, lines in split.items():
        for start in range(len(lines)):
            end = next((e for e in range(start, len(lines)) if sum(len(words(x)) for x in lines[start : e + 1]) >= 12), None)
            if end is None:
                continue
            other, at = seen.setdefault(tuple(lines[start : end + 1]), (key, start))
            if (other, at) != (key, start):
                low, high = 0, end - start
                while min(start, at) + low > 0 and lines[start + low - 1] == split[other][at + low - 1]:
                    low -= 1
                while max(start + high + 1 - len(lines), at + high + 1 - len(split[other])) < 0 and lines[start + high + 1] == split[other][at + high + 1]:
                    high += 1
                gone[key] |= set(range(start + low, start + high + 1))
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), min_words=12)
    left = {r.document.doc_id: r.text for r in found.collect()}
    assert left == {key: "\n".join(x for k, x in enumerate(lines) if k not in gone[key]) for key, lines in split.items()}
    assert sum(map(bool, gone.values())) > 20 and sum(not lines for lines in gone.values()) > 10


def test_near_duplicates_match_all_pairs(corpus):
    rows = corpus.select("doc_id", "text").collect()
    sets = [{tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if (w := words(r.text)) else set() for r in rows]
    alike = lambda a, b: bool(a | b) and len(a & b) >= 0.8 * len(a | b)
    links = Counter((str(rows[i].doc_id), sum(alike(sets[i], s) for j, s in enumerate(sets) if j != i)) for i in range(len(rows)))
    found = jaccard_join.join_near_duplicates(corpus).cache()
    assert Counter((str(r.doc_id), r.n_links) for r in found.collect()) == links
    assert {r.class_id for r in found.where("doc_id between 20 and 22").collect()} == {20}
    kept = jaccard_join.keep_one_of_each(corpus, found)
    assert kept.columns == corpus.columns and kept.where("doc_id between 20 and 22").count() == 1
    assert jaccard_join.join_near_duplicates(corpus.limit(0)).isEmpty()


def test_packing_is_a_round_trip(corpus):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    pieces = packing.pack_documents(corpus.dropDuplicates(["doc_id"]), os.path.join(folder, "byte_bpe_50k.tiktoken"), size=64, range_bytes=4000).collect()
    for document in {r.document for r in pieces}:
        own = sorted((r for r in pieces if r.document == document), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*coder.encode(document.text or "", add_special_tokens=False).ids, 0]
        assert zlib.crc32(bytes(own[0].ids)) and own[0].doc_tokens == len(ids)
    for sequence in {r.sequence_id for r in pieces}:
        own = sorted((r.offset, r.length) for r in pieces if r.sequence_id == sequence)
        assert [a for a, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist() and sum(own[-1]) <= 64


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.array([(a, b, c) for a in range(4) for b in range(4) for c in range(4)])
    order = grid[np.argsort(packing.hilbert_key(grid, bits=2))]
    assert sorted(packing.hilbert_key(grid, bits=2)) == list(range(64))
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_additive_model_learns_a_curve_and_a_pair():
    values = np.random.default_rng(3).random((4000, 3))
    good = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_additive_model(values[:3000], good[:3000])
    assert ((model.score(values[3000:]) > 0.5) == good[3000:]).mean() > 0.9
    assert quality_model.fit_additive_model(np.zeros((0, 3)), np.zeros(0)).score(values[:2]).tolist() == [0.5, 0.5]


def test_learned_models_hold_out(spark, small):
    """Quality, language and toxicity on documents whose labels were not used."""
    read = lambda name: spark.read.parquet(os.path.join(small, f"{name}.parquet"))
    documents, labels = read("documents"), read("labels")
    quality = quality_model.quality_scores(documents, labels).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93
    found = language_id.document_languages(documents).where("held_out").join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = toxicity.train_toxicity_model(documents, labels.where("doc_id % 4 <> 0"))
    graded = toxicity.grade_toxicity(documents, model).select("document.doc_id", F.col("toxic").alias("told"))
    told = graded.where("doc_id % 4 = 0").join(labels, "doc_id")
    assert told.agg(F.avg((F.col("told").cast("int") == F.col("toxic")).cast("int"))).first()[0] > 0.9


def test_texts_without_telling_words_count_in_the_toxicity_fit(spark):
    """Made-up texts: most harmless ones hold no telling word, so a text without one is harmless."""
    rows = [(k, "common text" + (" vile" if k < 30 else " kind" if k < 60 else ""), int(k < 30)) for k in range(330)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    found = toxicity.grade_toxicity(labelled, model)
    assert found.where("toxic <> (document.toxic = 1)").isEmpty()
    assert found.where("document.doc_id >= 60 and toxic_p > 0.1").isEmpty()


def test_limits_of_languages_come_from_all_their_texts(spark):
    """Two made-up languages, one after the other in the table, and texts in neither."""
    speak = lambda letters, seed: "".join(random.Random(seed).choice(letters) for _ in range(300))
    rows = [(k, speak("abcde ", k), "aa") for k in range(2500)] + [(k, speak("vwxyz ", k), "vv") for k in range(2500, 2600)]
    spoken = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    models = language_id.train_language_models(spoken)
    assert models.languages == ["aa", "vv"] and (models.limits < 5).all()
    others = spark.createDataFrame([(1, speak("ghijklm ", 1)), (2, speak("abcde ", 2)), (3, speak("vwxyz ", 3)), (4, None)], "id long, text string")
    found = {r.document.id: (r.rejected, r.entropy is None) for r in language_id.identify_languages(others, models).collect()}
    assert found == {1: (True, False), 2: (False, False), 3: (False, False), 4: (True, True)}


def test_letter_models_match_a_plain_version(spark):
    """Probabilities of made-up texts against counting in dictionaries, also for triples the models never met."""
    spoken = {"aa": ["Abba, abc cab!", "ba"], "vv": ["xyz Éa 字典字", "zz 7 y"]}

    def triples(text: str) -> list[tuple]:
        spaced = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return list(zip(spaced, spaced[1:], spaced[2:], strict=False))

    def chance(own: Counter, run: tuple) -> float:
        if not run:
            return 1 / sum(chr(p).isalpha() for p in range(0x110000))
        once, twice = (sum(n == k for n in own.values()) for k in (1, 2))
        less = once / (once + 2 * twice) if once and twice else 0.5
        followers = [n for r, n in own.items() if r[:-1] == run[:-1]]
        rest = less * len(followers) / sum(followers) if followers else 1
        seen = max(own[run] - less, 0) / sum(followers) if own[run] else 0
        return seen + rest * chance(Counter(r[1:] for r in own), run[1:])

    rows = [(text, name) for name, own in spoken.items() for text in own]
    models = language_id.train_language_models(spark.createDataFrame(rows, "text string, lang string"))
    asked = ["abc", "字典 é", "qq zzz", "дом", "", "12", "a"]
    (part,) = texts.slices(pa.array(asked))
    entropy, letters = models.entropy(part)
    assert letters.tolist() == [len(triples(text)) for text in asked]
    for k, name in enumerate(models.languages):
        own = Counter(t for text in spoken[name] for t in triples(text))
        for text, found in zip(asked, entropy[:, k], strict=True):
            assert found == pytest.approx(-sum(np.log(chance(own, t)) for t in triples(text)) / max(len(triples(text)), 1), rel=1e-5)


def test_languages_in_one_large_script_are_told_apart(spark):
    """Two made-up languages that share 3,000 Chinese characters and differ in what follows what."""
    def speak(step: int, seed: int) -> str:
        chance, at, out = random.Random(seed), seed, []
        for _ in range(200):
            at = (at * step + chance.randrange(3)) % 3000
            out.append(chr(0x4E00 + at))
        return "".join(out)

    rows = [(k, speak((7, 11)[k % 2], k), f"l{k % 2}") for k in range(600)]
    table = spark.createDataFrame(rows, "id long, text string, lang string")
    models = language_id.train_language_models(table.where("id < 500"))
    found = language_id.identify_languages(table.where("id >= 500"), models)
    assert found.where("lang_pred <> document.lang").isEmpty()


def test_learned_models_take_odd_texts_and_empty_tables(spark, corpus):
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in range(12)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        assert quality_model.quality_scores(corpus, some).where("score between 0 and 1").count() == corpus.count()
        assert toxicity.toxicity_grades(corpus, some).where("severity between 0 and 3").count() == corpus.count()
    spoken = corpus.withColumn("lang", F.when(F.col("doc_id") < 12, "xx"))
    found = language_id.document_languages(spoken)
    assert {str(r.doc_id): r.lang_pred for r in found.where("doc_id >= 30").collect()} == {"30": "und", "31": "und", "32": "xx", "33": "und", "34": "xx"}
    assert language_id.document_languages(spoken.withColumn("lang", F.lit(None).cast("string"))).where("lang_pred <> 'und'").isEmpty()
