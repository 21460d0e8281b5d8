"""Operators on document texts, against plain versions of the same rules and on odd rows."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import fingerprints, language, lines, packing, quality, repeats, templates, toxicity
from blotter.session import table_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, **columns):
    """One document per text, with ids from 0 and an extra column that no operator may trip over."""
    rows = [(k, x, columns.get("lang", "en"), columns.get("source", "s"), len(x or "")) for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("key", F.lit("extra")).withColumn("label", F.lit("extra"))


def words(rng, count, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


# Languages


def test_language_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = language.document_languages(spark, folder).join(spark.read.parquet(table_path(folder, "documents")), "doc_id")
    row = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.97 and 0 <= row[1] and row[2] <= 1


def test_language_ranks_follow_counts():
    assert language.ranked_grams("aab", 2).tolist() == [ord("a") % 1022 + 2, ord("b") % 1022 + 2]


def test_language_of_odd_texts(spark):
    docs = docs_of(spark, ["the cat and the hat", None, "", "12 !!", "cat"])
    profiles = language.language_profiles(docs.unionByName(docs_of(spark, [None, "der hund und das haus"], lang="de")))
    found = docs.select(language.detect_language(F.col("text"), profiles).alias("x")).select("x.*").collect()
    assert [x.lang for x in found] == ["en", "und", "und", "und", "en"]
    assert language.language_profiles(docs.limit(0)) == {}
    assert docs.select(language.detect_language(F.col("text"), {})["lang"]).first()[0] == "und"


# Boilerplate lines


def test_lines_repeated_on_a_site_go(spark):
    long = "a line of its own number {} that is longer than the notice"
    own = [(k, f" notice \n{long.format(k)}\n\nend {k}", "a", "x") for k in range(10)] + [(k, f"notice\n{long.format(k)}", "b", "x") for k in range(10, 14)]
    odd = [(20, None, "a", "x"), (21, "notice", None, "x"), (22, "notice", "a", "x"), (None, "", "a", None)]
    docs = spark.createDataFrame(own + odd, "doc_id long, text string, source string, site string")
    found = lines.drop_boilerplate_lines(docs, max_share=0.5)
    assert found.columns == docs.columns
    texts = {x.doc_id: x.text for x in found.collect()}
    assert texts[3] == f"{long.format(3)}\n\nend 3"
    assert texts[12].startswith("notice")  # four pages are too few
    assert texts[20] is None and texts[21] == "notice" and texts[None] == ""
    assert texts[22] == ""
    assert lines.drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_short_pages_lose_boilerplate_and_copies_stay(spark):
    notice = "a notice that is much longer than the page's own words"
    texts = [f"{notice}\nown {k}" for k in range(20)] + ["one page\nheld often"] * 20
    found = [x.text for x in lines.drop_boilerplate_lines(docs_of(spark, texts)).orderBy("doc_id").collect()]
    assert found == [f"own {k}" for k in range(20)] + ["one page\nheld often"] * 20


# SimHash


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def test_fingerprints_equal_the_plain_rule():
    rng = random.Random(1)
    for text in ["", "One", "one TWO", "É a b c\x0bd", " ".join(words(rng, 500))]:
        assert fingerprints.fingerprint(text.encode()) == plain_fingerprint(text)


def test_near_pairs_equal_all_comparisons(spark):
    rng = np.random.default_rng(3)
    found = set()
    for base in rng.integers(0, 2**63, 40, dtype=np.uint64):
        for _ in range(30):
            found.add(int(base) ^ sum({1 << int(k) for k in rng.integers(0, 64, rng.integers(0, 5))}))
    prints = np.array(sorted(found), dtype=np.uint64)
    group = {x: x for x in found}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for k, a in enumerate(prints):
        for b in prints[k + 1 :][np.bitwise_count(prints[k + 1 :] ^ a) <= 2]:
            low, high = sorted((root(int(a)), root(int(b))))
            group[high] = low
    want = collections.Counter(collections.Counter(root(x) for x in found).values())
    table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "print long")
    for node_size in (1024, 8):  # the small size makes nodes divide several times
        links = fingerprints.near_links(table, 2, node_size)
        parts = fingerprints.connected_components(links).groupBy("component").count().collect()
        got = collections.Counter(x["count"] for x in parts)
        assert got == collections.Counter({k: v for k, v in want.items() if k > 1})


def test_one_of_each_group_stays(spark):
    rng = random.Random(4)
    text = " ".join(words(rng, 300))
    docs = docs_of(spark, [text, text.upper(), None, "", "  ", " ".join(words(rng, 300)), text]).union(docs_of(spark, [text]))
    kept = fingerprints.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(x.doc_id for x in kept.collect()) == [0, 2, 5]
    assert fingerprints.keep_one_of_each(docs.limit(0)).count() == 0


# Benchmark questions

QUESTION = "A train from Boston travels 60 miles in 2 hours and then another 60 miles before lunch so how far does it go"


def test_questions_are_found_with_other_values(spark):
    benchmark = spark.createDataFrame([(7, QUESTION), (8, None), (None, QUESTION), (9, "too short")], "item_id long, text string")
    other = QUESTION.replace("60", "75").replace("2", "3").replace("Boston", "Denver").replace("miles", "km")
    texts = [
        f"Some words. {QUESTION} And more.",
        f"intro {other}",
        QUESTION.replace("60", "75", 1),  # equal values became different ones
        "too short",
        " ".join("12" for _ in range(60)),
        None,
        "",
        " ".join(QUESTION.split()[:9]),
    ]
    found = docs_of(spark, texts).select("doc_id", templates.benchmark_items(F.col("text"), benchmark).alias("x")).orderBy("doc_id").collect()
    assert [x.x for x in found] == [[7], [7], [], [9], [], [], [], []]
    blocks = docs_of(spark, texts).select(templates.benchmark_items(F.col("text"), benchmark, pass_words=5).alias("x")).first().x
    assert blocks == [7]
    assert docs_of(spark, texts).select(templates.benchmark_items(F.col("text"), benchmark.limit(0)).alias("x")).first().x == []


def test_names_at_sentence_starts_and_merged_values():
    apples = "Anna has 5 apples. Ben gives her 3 more. How many apples does Anna have now?"
    questions = templates._Questions([(1, apples), (2, QUESTION)])
    assert questions.within(apples.replace("Anna", "Carla").replace("Ben", "Dan")) == [1]
    assert questions.within(apples.replace("5", "4").replace("3", "4").lower()) == [1]
    assert questions.within(apples.replace("Anna", "Carla", 1)) == []
    assert questions.within(QUESTION.replace("60", "2")) == [2]


def test_short_questions_and_those_of_values_are_found():
    asked = ["What is the capital of France?", "Add 12 and 7, 30, 41, 5, 66, 8, 90, 13 and 2 km", "Tom, Ann, Eve, Max and Kim share what they find on one day"]
    questions = templates._Questions(list(enumerate(asked)))
    for k, question in enumerate(asked):
        assert questions.within(f"they asked {question} Nobody knew.") == questions.within(question.lower()) == [k]
    assert questions.within("What is the capital of Spain? Add 12 and 7, 30, 41, 5, 66, 8, 90, 13 and 3 km") == []


def test_short_questions_are_found_with_other_numbers():
    questions = templates._Questions([(1, "What is 12 plus 7?"), (2, "Is 7 odd?"), (3, "How many legs do 4 cats and 4 dogs have?")])
    assert questions.within("Please answer: what is 30 plus 41? Thanks.") == [1]
    assert questions.within("What is 30 times 41? What is 30 plus x? Is 9 odd?") == []
    assert questions.within("How many legs do 6 cats and 6 dogs have?") == [3]
    assert questions.within("How many legs do 6 cats and 5 dogs have?") == []
    assert questions.within("Is 7 odd? What is 12 plus") == [2]


def test_planted_questions_are_found(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, items = (spark.read.parquet(table_path(folder, x)) for x in ("documents", "benchmark"))
    planted = docs.join(items.withColumnRenamed("text", "question"), F.expr("contains(text, question)")).select("doc_id").distinct()
    found = templates.contaminated_documents(spark, folder).filter("contaminated").select("doc_id")
    assert sorted(found.collect()) == sorted(planted.collect())


# Packing


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.TextTokenizer(file.read())


def test_units_give_the_ids_of_whole_texts(tokenizer):
    rng = random.Random(5)
    texts = ["".join(rng.choices(" \n\tab'1.é　  ", k=rng.randrange(14))) for _ in range(3000)]
    unaltered = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [*texts, "it's  'll", "<|endoftext|> x", "x<|endoftext|>", "a \n\n  b "]:
        whole = unaltered.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == whole


def test_local_search_goes_on_where_the_emptiest_bins_are_stuck():
    assert len(packing.empty_bins([[0], [1], [2, 3], [4]], [6, 6, 4, 3, 7], 10, neighbours=2)) == 3


def test_local_search_empties_bins():
    lengths = [6, 5, 5, 4, 4, 3, 3]
    bins = packing.empty_bins([[0, 5], [1, 3], [2, 4], [6]], lengths, 10)
    assert len(bins) == 3 and sorted(x for y in bins for x in y) == list(range(7))
    assert all(sum(lengths[x] for x in y) <= 10 for y in bins)


def test_packed_pieces_give_documents_back(spark, tokenizer):
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.choice([1, 5, 40, 900, 3000]))) for _ in range(60)] + [None, "", "same", "same"]
    rows = packing.pack_documents(docs_of(spark, texts)).collect()
    ids = {k: tokenizer.ids(x or "") + bytes(4) for k, x in enumerate(texts)}
    sequences = collections.defaultdict(list)
    for row in rows:
        own = ids[row.doc_id][4 * row.start : 4 * (row.start + row.length)]
        assert len(own) == 4 * row.length and zlib.crc32(own) == row.ids_crc32
        assert row.length == 2048 or row.piece == 0
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sum(x.length for x in rows) == sum(len(x) // 4 for x in ids.values())
    for places in sequences.values():
        places.sort()
        assert [x for x, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 2048
    assert len(sequences) <= -(-sum(x.length for x in rows) // 2048) + 1
    assert packing.pack_documents(docs_of(spark, texts).limit(0)).count() == 0


# Repeated passages


def plain_removal(texts, length):
    split = [(x or "").encode().split() for x in texts]
    seen = collections.Counter(tuple(x[k : k + length]) for x in split for k in range(len(x) - length + 1))
    found = []
    for own in split:
        gone = {k + n for k in range(len(own) - length + 1) if seen[tuple(own[k : k + length])] > 1 for n in range(length)}
        found.append((len(own), len(gone), b" ".join(x for k, x in enumerate(own) if k not in gone).decode()))
    return found


@pytest.mark.parametrize("length", [5, 8, 35])
def test_repeats_equal_all_comparisons(spark, length):
    rng = random.Random(length)
    shared = [words(rng, n) for n in (length - 1, length, length + 1, 3 * length)]
    texts = [None, "", "one", " ".join(shared[3]), " ".join(shared[3]), " ".join(["again"] * (length + 3))]
    for _ in range(60):
        parts = [rng.choice(shared)[rng.randrange(3) :] if rng.random() < 0.4 else words(rng, rng.randrange(60), "ab") for _ in range(5)]
        texts.append(" ".join(x for y in parts for x in y))
    docs = docs_of(spark, texts).repartition(7, "doc_id")
    found = repeats.remove_repeats(docs, length=length, bucket_chars=2000).select("doc_id", "without_repeats.*").orderBy("doc_id").collect()
    assert [(x.n_words, x.n_removed, x.text) for x in found] == plain_removal(texts, length)
    assert repeats.remove_repeats(docs.limit(0), length=length).count() == 0


def test_repeats_digest(spark, data_root):
    found = repeats.documents_without_repeats(spark, f"{data_root}/odd").filter("n_removed = n_words").first()
    assert found.kept_sha256 == hashlib.sha256(b"").hexdigest()


# Quality


def test_ordinal_model_orders_grades():
    rng = np.random.default_rng(7)
    features = rng.normal(size=(3000, 3)).astype(np.float32)
    score = features @ [2, -1, 0] + rng.logistic(size=3000)
    model = quality.fit_ordinal(features, np.digitize(score, [-1, 0.5, 2]) + 1.0)
    assert np.allclose(model.weights, [2, -1, 0], atol=0.2) and np.allclose(model.thresholds, [-1, 0.5, 2], atol=0.25)
    assert (np.diff(model.tails(features), axis=1) <= 0).all()


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(table_path(folder, x)) for x in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.filter("doc_id % 3 <> 0"))
    graded = docs.select("doc_id", quality.accepted(quality.grade_text(F.col("text"), model)).cast("int").alias("kept"))
    row = labels.filter("doc_id % 3 = 0").join(graded, "doc_id").agg(F.avg((F.col("kept") == F.col("quality")).cast("double"))).first()
    assert row[0] > 0.95


def test_quality_of_odd_rows(spark):
    docs = docs_of(spark, ["good text", None, ""])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_quality(docs, none) is None
    one = quality.fit_quality(docs, spark.createDataFrame([(0, 3), (None, 1), (1, 2), (2, None)], "doc_id long, quality int"))
    for model in (None, one):
        assert docs.filter(quality.accepted(quality.grade_text(F.col("text"), model))).count() == 3
    assert docs.select(quality.grade_text(F.col("text"), one)["expected_grade"]).first()[0] == 3


# Toxicity


def test_disguised_words_are_restored(spark):
    # The insults are made up for the test.
    model = toxicity.letter_model(docs_of(spark, ["the idiot and the moron are worthless trash", None, ""] * 5))
    assert [toxicity.restore(x, model) for x in ("1d10t", "IDIOOOOT!", f"idi{'o' * 60}t", "m0r0n,", "tr@$h", "the", "42", "")] == ["idiot", "idiot", "idiot", "moron", "trash", "the", "42", ""]
    assert toxicity.word_features("idiot") <= toxicity.TextFeatures(model).of("you i d i o t !")


def test_words_with_spaces_inside_are_restored(spark):
    # The insults are made up for the test.
    texts = ["you are the idiot and a moron of it, to be as worthless as trash", "it is to be, and the idiot has a moron", "you are a man"]
    model = toxicity.letter_model(docs_of(spark, texts * 20))
    cases = {
        "a i d i o t": "a idiot", "id iot": "idiot", "i d i o t m o r o n": "idiot moron", "i.d.i.o.t": "idiot", "1 d\n1  0 t": "idiot",
        "to the": "to the", "it is": "it is", "i" + "d" * 50_000 + "iot": "idiot",
    }
    assert {x: toxicity.restore(x, model) for x in cases} == cases
    for text in ("you are a i d i o t", "so an id iot wrote", "m o r o n i d i o t"):
        assert toxicity.word_features("idiot") <= toxicity.TextFeatures(model).of(text)
    long = "i d i o t " * 20_000
    assert toxicity.word_features("idiot") <= toxicity.TextFeatures(model).of(long)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = toxicity.document_toxicity(spark, folder).join(spark.read.parquet(table_path(folder, "labels")), "doc_id").filter("held_out")
    rates = {x.toxic: x.rate for x in found.filter("toxic is not null").groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.8 and rates[0] < 0.02


def test_toxicity_without_labels(spark):
    docs = docs_of(spark, ["text", None, ""])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), toxicity.letter_model(docs.limit(0)))
    assert all(0 <= x[0] < 0.5 for x in docs.select(toxicity.toxicity(F.col("text"), model)).collect())
