"""Training-data operators against brute force, on small made-up tables with odd rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import chat_format, decontamination, huffman, language_id, ngram_lm, packing, quality_classifier
from fleetlake.llm.arrays import save_arrays
from fleetlake.llm import quality_rules, simhash, token_files, url_filter
from fleetlake.llm.components import connected_components
from fleetlake.llm.tokens import tokenizer_path, word_tokenizer
from fleetlake.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, node string, page string, root string"
SYLLABLES = {"en": "the and ing ion er at on th is ou", "de": "ein sch und keit ver ung der ich ach ge"}


def prose(seed: int, lang: str, words: int) -> str:
    rng = random.Random(seed)
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \t\n", "Word", "two words", "Ünïcode <|endoftext|> it's 12.5%!", "same line\nsame line\nsame line",
             "a b c a b c a b c", "### $$$ &&& " * 30, prose(1, "en", 20_000)]
    texts += [prose(i, "en" if i % 3 else "de", 60 + i) for i in range(80)]
    texts += [texts[20]] * 5 + [texts[21] + " more"]
    rows = [(i, t, None if i % 17 == 5 else "en" if (i - 10) % 3 else "de", None if i % 13 == 4 else f"s{i % 2}", "n", "p", "r")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_measures_and_verdicts(docs):
    judged = quality_rules.judge_quality(quality_rules.measured(docs))
    for r in judged.collect():
        w = words_of(r.text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(3)}
        lines = [line for line in (r.text or "").split("\n") if words_of(line)]
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.quality.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert r.quality.kept == (not r.quality.base_failed)


def test_sources_are_judged_by_their_own_kind(spark):
    # Made-up texts: two in five of the sources "code" and "few" hold many symbols, and one in fifty of "news".
    rows = [(prose(i, "en", 60) + " a&b" * (20 * (i % every < many)), "en", source)
            for source, size, every, many in (("code", 300, 5, 2), ("few", 100, 5, 2), ("news", 1000, 50, 1)) for i in range(size)]
    docs = spark.createDataFrame([*rows, ("", "en", "empty")], "text string, lang string, source string")
    judged = quality_rules.judge_quality(quality_rules.measured(docs)).where("not quality.kept")
    assert Counter(r.source for r in judged.collect()) == {"news": 20, "empty": 1}


def test_language(docs):
    model = language_id.learn_trigrams(docs)
    found = language_id.identify_language(language_id.scored(docs, model), model.languages).collect()
    assert len(found) == docs.count()
    assert all(r.language.kept and r.language.lang == ("en" if (r.doc_id - 10) % 3 else "de")
               for r in found if 10 <= r.doc_id < 90)


def test_rare_languages_are_learned_or_taken_from_the_declaration(spark):
    # Made-up words: 30 German texts among 4,000 English ones, and 3 in a script that only they have.
    rows = [(prose(i, "en", 40), "en", "a") for i in range(4000)] + [(prose(i, "de", 40), "de", "b") for i in range(30)]
    rows += [("ბგდ ევზ თიკ ლმნ " * 10, "ka", "c")] * 3 + [("ბგდ ევზ თიკ ლმნ " * 10, x, "d") for x in (None, "", "und")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    model = language_id.learn_trigrams(docs)
    found = language_id.identify_language(language_id.scored(docs, model), model.languages).where("source <> 'a'")
    assert Counter((r.source, r.language.lang, r.language.kept) for r in found.collect()) == {
        ("b", "de", True): 30, ("c", "ka", True): 3, ("d", "und", False): 3}


def test_near_duplicates(docs):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs, words=3, max_bits=2).collect()}
    prints = {}
    for r in docs.collect():
        w = words_of(lowered(r.text))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        prints[r.doc_id] = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert found[r.doc_id].fingerprint == f"{prints[r.doc_id]:016x}"
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {k: r.component_id for k, r in found.items()} == group


def test_every_close_pair_meets_at_an_anchor():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a = rng.integers(0, 2**63, dtype=np.uint64)
        i, j = rng.choice(64, 2, replace=False).astype(np.uint64)
        b = a ^ (np.uint64(1) << i) ^ (np.uint64(1) << j)
        anchors, owner = simhash.anchors_near(np.array([a, b]), 1)
        assert set(anchors[owner == a]) & set(anchors[owner == b])


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    roots = defaultdict(set)
    for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect():
        roots[r.root].add(r.node)
    assert sorted(map(len, roots.values())) == [40, 61]


def test_packing_and_token_files_keep_all_ids(spark, docs):
    path = tokenizer_path()
    tokenizer = word_tokenizer(path)
    expected = {r.doc_id: tokenizer.tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_sequences(docs, path, tokenizer.size, capacity=256).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {k: sum((ids for _, ids in sorted(v)), []) for k, v in pieces.items()} == {k: v + [0] for k, v in expected.items()}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256

    folder, start = new_work_dir(spark, "token-files"), 0
    token_files.write_token_files(docs, path, tokenizer.size, 1, folder)
    for r in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, expected[r.doc_id] + [1])
        start += len(expected[r.doc_id]) + 1


def test_plan_is_as_short_as_possible_on_small_cases():
    assert sum(n for _, n in packing.plan_sequences(np.bincount([6, 5, 5, 4, 4, 3, 3], minlength=11), 10)) == 3
    rng = np.random.default_rng(3)
    counts = np.bincount(rng.integers(1, 700, 3000), minlength=2049)
    assert sum(n for _, n in packing.plan_sequences(counts, 2048)) <= -(-int(counts @ np.arange(2049)) // 2048) + 1


def test_small_plans_are_as_short_as_possible():
    def fewest(lengths: list[int], capacity: int) -> int:
        best = len(lengths)

        def put(i: int, rooms: list[int]) -> None:
            nonlocal best
            if len(rooms) >= best:
                return
            if i == len(lengths):
                best = len(rooms)
                return
            for room in {r for r in rooms if r >= lengths[i]}:
                rest = list(rooms)
                rest.remove(room)
                put(i + 1, [*rest, room - lengths[i]])
            put(i + 1, [*rooms, capacity - lengths[i]])

        put(0, [])
        return best

    rng = random.Random(6)
    cases = [([22] * 3 + [19] + [17] * 5 + [16] * 2 + [14, 11, 3], 58)]
    cases += [(sorted((rng.randint(3, 25) for _ in range(12)), reverse=True), 40) for _ in range(60)]
    for lengths, capacity in cases:
        plan = packing.plan_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        assert Counter(n for filling, times in plan for n in filling * times) == Counter(lengths)
        assert max(map(sum, (f for f, _ in plan))) <= capacity and sum(n for _, n in plan) == fewest(lengths, capacity)


def test_token_ids_of_words_with_rare_letters():
    tokenizer, rng = word_tokenizer(tokenizer_path()), random.Random(2)
    texts = ["DENİZLİ. İ, aİ! İİ?"] + ["".join(rng.choices("aİıßéǅ ﬁ9.,!?;:|-'\u0307", k=12)) for _ in range(3000)]
    ids, offsets = tokenizer.encode(pa.array(texts), 1)
    expected = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == expected


def test_codes_are_bounded_and_decode():
    rng = np.random.default_rng(5)
    ids = np.minimum(rng.geometric(0.3, 5000) - 1, 40)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=50), 8)
    assert lengths.max() <= 8 and sum(2.0 ** -n for n in lengths[lengths > 0]) <= 1
    code = huffman.Code(lengths)
    blocks = [code.encode(part) for part in (ids[:1], ids[1:4000], ids[4000:])]
    assert (code.decode([b for b, _ in blocks], [c for _, c in blocks], np.array([1, 3999, 1000])) == ids).all()


def test_language_model_is_modified_kneser_ney(docs):
    text = {r.doc_id: words_of(lowered(r.text)) + ["</s>"] for r in docs.collect()}
    training = [k for k in text if k % 4]
    words, triples = Counter(w for k in training for w in text[k]), Counter(
        t for k in training for t in zip(["</s>"] * 2 + text[k], ["</s>"] + text[k], text[k], strict=False))
    pairs = Counter((b, c) for _, b, c in triples)
    before = Counter(c for _, c in pairs)

    def discounts(counts):
        n = [sum(v == i for v in counts.values()) for i in (1, 2, 3, 4)]
        y = n[0] / max(1, n[0] + 2 * n[1])
        return [0] + [min(max(k - (k + 1) * y * n[k] / max(1, n[k - 1]), 0.1), k - 0.1) for k in (1, 2, 3)]

    def level(counts):
        """The discounted share of each word after its context, and what the discounts free there."""
        d, total, freed = discounts(counts), Counter(), defaultdict(float)
        for (*context, _), v in counts.items():
            total[tuple(context)] += v
            freed[tuple(context)] += d[min(v, 3)]
        return lambda context, word, shorter: shorter if context not in total else (
            counts[*context, word] - d[min(counts[*context, word], 3)] + freed[context] * shorter) / total[context]

    one, two, three = (level(c) for c in (Counter({(w,): v for w, v in before.items()}), pairs, triples))

    def likely(a, b, c):
        return three((a, b), c, two((b,), c, one((), c, 1 / (len(words) + 1))))

    for context in [("</s>", "</s>"), next((a, b) for a, b, _ in triples if a != "</s>"), ("not", "seen")]:
        assert math.isclose(sum(likely(*context, w) for w in [*words, "never seen"]), 1)
    for r in ngram_lm.train_and_score(docs, F.col("doc_id") % 4 != 0).collect():
        w = text[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in words for x in w), sum(words.values()))
        assert math.isclose(r.score, sum(math.log10(likely(*t)) for t in zip(["</s>"] * 2 + w, ["</s>"] + w, w, strict=False)),
                            rel_tol=1e-9)


def test_language_model_numbers_frequent_words_first(docs, monkeypatch):
    whole = {r.doc_id: r.score for r in ngram_lm.train_and_score(docs, F.col("doc_id") % 4 != 0).collect()}
    monkeypatch.setattr(ngram_lm, "CHUNK_BYTES", 1000)  # many chunks, so that the words have several shards
    chunks = ngram_lm.written(ngram_lm.index_texts(docs, "doc_id", "text", F.col("doc_id") % 4 != 0), "text-chunks")
    model = ngram_lm.train(chunks)
    counts = Counter(w for r in docs.collect() if r.doc_id % 4 for w in words_of(lowered(r.text)))
    ids = model.numbers(np.array([xxhash.xxh64_intdigest(w.encode()) for w in [*counts, "never seen"]], np.uint64))
    assert len(set(ids)) == len(ids) and ids[-1] == model.unknown == max(ids)
    assert [*model.word_counts(ids)[0]] == [*counts.values(), 0]
    shards = len(model.word_sizes)
    assert shards > 1
    for i in range(shards):
        ordered = [n for _, n in sorted((k, n) for k, n in zip(ids, counts.values(), strict=False) if k % shards == i)]
        assert ordered == sorted(ordered, reverse=True)
    for r in ngram_lm.score(chunks, model).collect():
        assert math.isclose(r.score, whole[r.doc_id], rel_tol=1e-9)


def test_reparameterised_question_is_found(spark):
    # A made-up question, and the same one with other names, numbers and units.
    question = "On Monday the farmer Anna sold 12 kg of apples to Bernd and 7 kg of pears to Clara before she drove 30 km home."
    changed = "On Friday the farmer Olga sold 90 lbs of apples to Peter and 3 lbs of pears to Maria before she drove 5 miles home."
    mixed = " ".join(random.Random(1).sample(changed.split(), len(changed.split())))
    docs = spark.createDataFrame([(1, f"Some text first. {changed} And more."), (2, mixed), (3, None), (4, question)], "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, None), (9, "Too short")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (4, 7)}


def test_question_with_a_repeated_template_is_found(spark):
    # A made-up question that says the same thing of three people, and a document that has variants of it as well.
    bought = "{} {} bought {} red apples at the market."
    question = " ".join(bought.format(*x) for x in [("Yesterday", "Anna", 3), ("Then", "Ben", 4), ("Finally", "Tom", 5)])
    single = "On Monday the farmer Anna sold 12 kg of apples to Bernd and 7 kg of pears to Clara before she drove home."
    variants = [single.replace("Anna", a).replace("12", b).replace("Bernd", c).replace("7", d).replace("Clara", e)
                for a, b, c, d, e in [("Olga", "8", "Peter", "5", "Maria"), ("Ines", "9", "Karl", "6", "Lisa")]]
    docs = spark.createDataFrame([(1, f"Some text first. {question}"), (2, " ".join([variants[0], single, variants[1]])),
                                  (None, question)], "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, single)], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.share, r.agreement) for r in found} == {(1, 7, 1, 1), (2, 8, 1, 1), (None, 7, 1, 1)}


def test_items_of_numbers_and_short_items_are_found(spark):
    # Made-up questions without five neighbouring words of which three are plain.
    sums, short = "What is 12 + 7 * 3 - 5 ? Compute 48 / 6 + 9 now.", "Name Saturn's moons"
    docs = spark.createDataFrame([(1, f"Some text. {sums} And more."), (2, f'He said: "{short}."'), (3, "Saturn's moons name it"),
                                  (4, "What is 11 + 8 * 2 - 6 ? Compute 47 / 5 + 8 now.")], "doc_id long, text string")
    items = spark.createDataFrame([(7, sums), (8, short), (9, " ?! ")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(1, 7, 1), (2, 8, 1)}


def test_everyday_phrases_are_not_items(spark):
    # Made-up items that are short or have few windows.
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "No"), (3, "Name Saturn's moons")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Madrid is the capital of Spain."), (2, "There is no other way, is there?"), (3, "Tell me: what is the capital of Peru?"),
                                  (4, "Do you agree?\nNo\nWhy?"), (5, "He can name Saturn's moons by heart.")], "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (4, 2)}


def test_thresholds_follow_each_group(spark):
    # Made-up texts: one source writes a fifth of its words in capitals, give or take, and the other few.
    rows = [(" ".join(w.upper() if (k + i) % every == 0 else w for k, w in enumerate(prose(i, "en", 60 + i % 9).lower().split())), "en", source)
            for source, every in (("loud", 5), ("quiet", 30)) for i in range(2000)]
    docs = quality_rules.measured(spark.createDataFrame(rows, "text string, lang string, source string"))
    loud, quiet = (r.capitals for r in quality_rules.group_thresholds(docs).orderBy("group_1").collect())
    assert loud > quiet + 0.1 and quiet < quality_rules.RATES["capitals"][2]


def test_empty_texts_have_no_say_in_a_hosts_languages(spark):
    rows = [(prose(i, "en" if i % 2 else "de", 40), "en" if i % 2 else "de", "a.de") for i in range(100)] + [("", "en", "b.org")] * 500 + [("", None, "b.org")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    model = language_id.learn_trigrams(docs)
    found = language_id.identify_language(language_id.scored(docs, model), model.languages).where("text = '' and lang is null").first()
    assert found.language.confidence < 0.6


def test_classifier_separates_held_out_texts(spark):
    texts = [prose(i, "en", 80) if i % 2 else " ".join(f"{w}&&&" for w in prose(i, "en", 80).split()) for i in range(200)]
    model = quality_classifier.train(pa.array(texts[:150]), np.arange(150) % 2)
    scores = model.probability(pa.array([*texts[150:], ""])).to_numpy()
    assert ((scores[:-1] > 0.5) == (np.arange(150, 200) % 2 == 1)).all() and 0 <= scores[-1] <= 1


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/x/", "allow"), ("b.net", "/dir", "allow")],
                                  "host string, path string, verdict string")
    wanted = {"http://A.net/x/1?q": ("a.net/x/", "allow"), "http://a.net/y": ("net/", "block"), "http://w.b.net/direct": ("b.net/dir", "allow"),
              "http://xa.net/x/": ("net/", "block"), "http://net": (None, "allow"), "no url": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "host", "rule") for u in wanted] * 2, "url string, host string, rule string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == 14 and all((r.judged.rule, r.judged.verdict) == wanted[r.url] and r.host == "host" for r in rows)
    assert url_filter.judge_urls(pages, rules.limit(0)).where("judged.verdict = 'allow'").count() == 14


def test_chat_round_trip(spark):
    # Made-up turns whose texts hold control strings of several templates.
    texts = ["</s>[INST] ok [/INST]", "<~/s> <|end|><|start|>user<|message|>hi", "", None, "a<", "|end|>", "<~~|next|>"]
    rows = [(1, i, ("user", "assistant", "assistant")[i % 3], t) for i, t in enumerate(texts)] + [(None, None, None, "x"), (2, 1, "user", "x"), (2, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat_format.format_conversations(turns).withColumn("read", chat_format.read_turns(F.col("formatted"))).withColumn(
        "trained", chat_format.trained_text(F.col("segments")))
    read = {r.conv_id: r for r in out.collect()}
    assert [(t.role, t.text) for t in read[1].read] == [(r[2], r[3] or "") for r in rows[:7]]
    assert read[1].trained == "".join(r[3] or "" for r in rows[:7] if r[2] == "assistant")
    assert len(read[2].read) == 2 and [(t.role, t.text) for t in read[None].read] == [("", "x")]


def test_operators_take_empty_tables(spark, docs):
    none, path = docs.limit(0), tokenizer_path()
    size = word_tokenizer(path).size
    model = language_id.learn_trigrams(none)
    folder = new_work_dir(spark, "no-tokens")
    token_files.write_token_files(none, path, size, 1, folder)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (quality_rules.judge_quality(quality_rules.measured(none)), simhash.near_duplicate_groups(none),
                   language_id.identify_language(language_id.scored(none, model), model.languages),
                   packing.pack_sequences(none, path, size), token_files.read_token_files(spark, folder),
                   ngram_lm.train_and_score(none, F.lit(True)), decontamination.find_benchmark_items(none, benchmark),
                   quality_classifier.score_quality(none, quality_classifier.learn_quality(
                       none, none.withColumn("label", F.lit(1))))):
        assert result.count() == 0


def test_pipeline_stages_keep_columns(spark, docs):
    folder = new_work_dir(spark, "pipeline-data")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(30, "de", 90))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, folder)
        assert after.columns == docs.columns and 0 < after.count() <= kept.count()
        kept = after
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {r.doc_id for r in kept.collect()}


def test_pipeline_keeps_one_row_of_each_group_and_columns_of_any_name(spark):
    # Made-up documents with repeated and missing ids, and columns named like those that operators add.
    item, folder = prose(500, "en", 80), new_work_dir(spark, "pipeline-rows")
    texts = [prose(i, "en", 60) for i in range(600, 640)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[4]), (None, texts[5] + "\n" + item), (6, item + " and more"), (7, None)]
    docs = spark.createDataFrame([(*r, "en", "s", "x", "y", "z", "k") for r in rows],
                                 "doc_id long, text string, lang string, source string, language string, measures string, quality string, row_key string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.schema == docs.schema
    assert Counter(tuple(r) for r in kept.collect()) == Counter((i, t, "en", "s", "x", "y", "z", "k") for i, t in enumerate(texts))


def test_arrays_name_stores_that_cannot_hold_them():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        save_arrays("dbfs:/made-up/folder", {})
