import math
import os

import numpy as np

from stayscope.llm import language_id, toxicity

# Made-up sentences: four small languages of their own words, and insults invented for the test.
WORDS = {"en": "the and of with that this from have", "de": "und der die nicht mit sich auf eine",
         "fr": "les des est dans pour une avec sur", "ru": "это как что для она все было быть"}


def sentences(lang: str, count: int, seed: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(WORDS[lang].split(), 30)) for _ in range(count)]


def test_filters_name_every_language_of_an_ngram():
    grams = {lang: np.unique(np.concatenate([*language_id.text_grams(" ".join(sentences(lang, 20, 1)))])) for lang in WORDS}
    filters = language_id.LanguageFilters(grams)
    for index, hashes in enumerate(grams.values()):
        assert filters.hits(hashes)[index] == len(hashes)  # no false negatives
    unseen = np.random.default_rng(1).integers(0, 1 << 63, 50_000, dtype=np.uint64)
    assert np.allclose(filters.hits(unseen) / len(unseen), filters.by_chance, atol=0.01)
    many = language_id.LanguageFilters({f"l{i}": hashes + np.uint64(i) for i in range(20) for hashes in [grams["en"]]})
    assert many.hits(grams["en"] + np.uint64(17))[17] == len(grams["en"])


def test_languages_of_odd_rows(spark):
    rows = [(i * 10 + n, text, lang, "clash") for i, lang in enumerate(WORDS) for n, text in enumerate(sentences(lang, 10, i))]
    rows += [(100, None, "en", ""), (101, "", None, ""), (102, "123 !?", "de", ""), (103, "DIE und, der!", None, ""), (103, "DIE und, der!", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    filters = language_id.fit_languages(docs)
    found = docs.select("doc_id", "lang", language_id.language_of("text", filters).alias("f")).select("doc_id", "lang", "f.*").collect()
    for row in found:
        expected = {100: "und", 101: "und", 102: "und", 103: "de"}.get(row.doc_id, row.lang)
        assert row.lang_pred == expected and 0 <= row.score <= 1
    kept = language_id.keep_known_languages(docs, filters)
    assert kept.columns == docs.columns and kept.count() == 42
    empty = language_id.fit_languages(docs.limit(0))
    assert docs.select(language_id.language_of("text", empty).alias("f")).filter("f.lang_pred != 'und'").isEmpty()


def test_held_out_languages(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(base, "documents.parquet")).select("doc_id", "lang").filter("lang IS NOT NULL")
    found = language_id.document_languages(spark, base).filter("held_out").join(labels, "doc_id")
    assert found.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99


def test_learner_keeps_few_weights():
    draw = np.random.default_rng(2)
    model = toxicity.FollowTheLeader()
    for _ in range(4000):
        label = int(draw.random() < 0.2)
        noise = draw.integers(100, 1 << toxicity.FEATURE_BITS, 100)
        model.learn(np.unique(np.append(noise, draw.integers(0, 5) if label else 50)), label)
    weights = model.weights()
    assert (weights[:5] > 1).all() and np.count_nonzero(weights) < 500


def test_learner_equals_plain_loops():
    """The published update rule for one weight at a time, over readable words and pairs instead of hashes."""
    draw = np.random.default_rng(3)
    rows = [(" ".join(draw.choice((WORDS["en"] + " Idiot" * label).split(), 12)), label) for label in draw.integers(0, 2, 300).tolist()]
    model, sums, squares = toxicity.FollowTheLeader(l1=0.5, l2=0.1, rate=0.3), {}, {}

    def grams(text):
        words = text.lower().split()
        return {*words, *zip(words, words[1:]), *zip(words, [None] * len(words), words[2:]), "always"}

    def weight(gram):
        z, n = sums.get(gram, 0), squares.get(gram, 0)
        return 0 if abs(z) <= 0.5 else -(z - math.copysign(0.5, z)) / ((1 + math.sqrt(n)) / 0.3 + 0.1)

    for text, label in rows:
        model.learn(toxicity.text_features(text), label)
        old = {gram: weight(gram) for gram in grams(text)}
        error = 1 / (1 + math.exp(-sum(old.values()))) - label
        for gram, before in old.items():
            n = squares.get(gram, 0)
            sums[gram] = sums.get(gram, 0) + error - (math.sqrt(n + error ** 2) - math.sqrt(n)) / 0.3 * before
            squares[gram] = n + error ** 2
    weights = model.weights()
    assert np.count_nonzero(weights) == sum(weight(gram) != 0 for gram in sums) > 10
    for text, _ in rows[:50]:
        assert math.isclose(weights[toxicity.text_features(text)].sum() + weights[-1], sum(map(weight, grams(text))), abs_tol=1e-9)


def test_toxicity_of_odd_rows(spark):
    clean = [(i, text, 0) for i, text in enumerate(sentences("en", 200, 3))]
    toxic = [(1000 + i, text.replace("with", "zonk", 1) + " zonk", 1) for i, text in enumerate(sentences("en", 100, 4))]
    labelled = spark.createDataFrame([*clean, *toxic, (2000, None, 0), (2001, "", 0)], "doc_id long, text string, toxic int")
    weights = toxicity.fit_toxicity(labelled)
    texts = spark.createDataFrame([("of the zonk",), ("of the and",), (None,), ("",), ("of the zonk",)], "text string")
    scores = [row[0] for row in texts.select(toxicity.toxicity_of("text", weights)).collect()]
    assert scores[0] == scores[4] > 0.5 > scores[1] and scores[2] == scores[3] < 0.5
    assert not toxicity.fit_toxicity(labelled.limit(0)).any()


def test_held_out_toxicity(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet")).select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, base).filter("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = rows.score[rows.toxic == 1].to_numpy(), rows.score[rows.toxic == 0].to_numpy()
    assert (toxic[:, None] > clean[None]).mean() > 0.95
    assert (clean < 0.5).mean() > 0.99


def test_no_gram_is_lost_where_a_long_text_is_cut(monkeypatch):
    text = "..Mañana, por la mañana   --- 123 el niño ÑANDÚ. " * 3 + "x"
    sizes = range(len(language_id.SIZES))
    whole = list(language_id.text_grams(text))
    for piece in (1, 2, 3, 7, 50):
        monkeypatch.setattr(language_id, "PIECE_CHARS", piece)
        found = list(language_id.text_grams(text))
        for size in sizes:
            assert np.concatenate(found[size::len(sizes)]).tolist() == whole[size].tolist()


def test_language_equals_plain_sets():
    """With filters as good as sets, the counts are those of a plain comparison of n-grams."""
    known = {lang: " ".join(sentences(lang, 20, 1)) for lang in WORDS}

    def grams(text):
        plain = "".join(char.lower() if char.isalpha() else " " for char in f" {text} ")
        plain = " " + " ".join(plain.split()) + " "
        return [plain[i:i + size] for size in language_id.SIZES for i in range(len(plain) - size + 1)]

    filters = language_id.LanguageFilters({lang: np.unique(np.concatenate([*language_id.text_grams(text)])) for lang, text in known.items()})
    for lang in WORDS:
        text = " ".join(sentences(lang, 3, 7))
        shares = {other: np.mean([gram in set(grams(known[other])) for gram in grams(text)]) for other in WORDS}
        found, score = filters.identify(text)
        assert found == max(shares, key=shares.get) and abs(score - max(shares.values())) < 0.01
