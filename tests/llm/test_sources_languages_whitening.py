"""Word use of sources, languages of words and whitened embeddings."""

import os
from itertools import pairwise, product
from pathlib import Path

import duckdb
import numpy as np
import pytest

import starledger.llm
from starledger.llm.embedding_whitening import Spectrum, fit_whitening, identity_error, whiten
from starledger.llm.language_id import LanguageModel, fit_languages, identify_languages
from starledger.llm.source_divergence import source_divergence
from tests.conftest import data_root

DIVERGENCE_SQL = (Path(starledger.llm.__file__).parent / "source_divergence.sql").read_text()


def both(spark, documents, view):
    found = sorted(tuple(r) for r in source_divergence(documents).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS {view}")
    return found, sorted(con.execute(DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_source_divergence_equals_a_count_word_by_word(spark, scale):
    path = os.path.join(data_root(), scale, "documents.parquet")
    found, expected = both(spark, spark.read.parquet(path), f"SELECT * FROM '{path}'")
    assert found == expected and len(found) > 1000


def test_source_divergence_of_odd_rows(spark, scratch):
    texts = ["Same Words here", "same same ÉCOLE 日本 x", None, "", "123 --- !", "rare" * 20]
    rows = [(texts[i % 6] if i % 5 else f"same word{i % 3} É", [None, "en", "", "xx"][i % 4], [None, "a", "b", "", "c"][i % 7 % 5], i, 0) for i in range(400)]
    rows += [("never often enough", "zz", s, 0, 0) for s in "ab"] + [("alone", "yy", "a", 0, 0)]
    path = os.path.join(scratch, "documents.parquet")
    spark.createDataFrame(rows, "text string, lang string, source string, term long, place int").write.parquet(path)
    found, expected = both(spark, spark.read.parquet(path), f"SELECT * FROM '{path}/*.parquet'")
    assert found == expected
    assert [r[2:] for r in found if r[0] == "zz"] == [("pair", "b", 0, 1), ("pair", "a", 0, 1)]
    assert source_divergence(spark.read.parquet(path).limit(0)).collect() == []


def test_spectrum_follows_rank_one_updates():
    random = np.random.default_rng(3)
    rows = random.normal(size=(200, 12)) * np.logspace(-3, 3, 12)
    rows[:, 2], rows[20:40], rows[50] = rows[:, 1], rows[20], 0  # equal columns, equal rows, an empty row
    spectrum = Spectrum(12)
    for i, row in enumerate(rows, 1):
        spectrum.add(row)
        whole = rows[:i].T @ rows[:i]
        assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, whole, atol=1e-11 * np.abs(whole).max())
        assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(12), atol=1e-11)


def test_whitening_equals_a_direct_decomposition(spark):
    random = np.random.default_rng(5)
    x = np.floor(random.normal(size=(900, 6)) @ np.diag([90, 50, 20, 10, 5, 0]) + 100_000).astype(int)
    odd = [(None, None), (1, []), (2, [1, None, 3, 4, 5, 6]), (3, [1, 2])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "id long, vector array<long>").selectExpr("*", "id as n", "'x' as row").repartition(40)
    model = fit_whitening(table, 4)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.n == 900 and np.allclose(model.variances, values[::-1][:4], rtol=1e-12) and np.isclose(model.total, values.sum())
    direct = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = sorted(whiten(table, model).collect())
    ours = np.array([r["whitened"] for r in found])
    assert [r["id"] for r in found] == list(range(900)) and np.allclose(ours * np.sign((ours * direct).sum(axis=0)), direct, atol=1e-10)
    sums = x.sum(axis=0).tolist()
    assert all(int(r["deviation"]) == sum((900 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for r, v in zip(found, x.tolist(), strict=True))
    assert identity_error(table, model) < 1e-10
    assert len(fit_whitening(table, 8).variances) == 5  # one dimension never changes


def test_whitening_without_vectors_or_variance(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id long, vector array<long>")
    assert [r["whitened"] for r in whiten(table, fit_whitening(table)).collect()] == [[], []]
    empty = table.limit(0)
    assert whiten(table.limit(0), fit_whitening(empty)).collect() == [] and identity_error(empty, fit_whitening(empty)) == 0


def test_word_chances_equal_a_sum_over_all_labellings():
    random = np.random.default_rng(0)
    model = LanguageModel(["a", "b", "c"], {}, np.zeros((1, 3)), np.zeros((1, 3)), np.zeros((3, 3)), random.normal(size=(3, 3)))
    scores, starts = random.normal(size=(200, 3)) * 2, [0, 1, 7, 12, 192, 200]
    first = np.isin(np.arange(200), starts)
    chances = model.sums(scores, first)[2]
    for a, b in ((0, 1), (1, 7), (7, 12), (192, 200)):
        total = np.zeros((b - a, 3))
        for labels in product(range(3), repeat=b - a):
            weight = np.exp(scores[range(a, b), labels].sum() + sum(model.changes[pair] for pair in pairwise(labels)))
            total[range(b - a), labels] += weight
        assert np.allclose(chances[a:b], total / total.sum(axis=1, keepdims=True))


def test_languages_of_unseen_and_mixed_texts(spark):
    random = np.random.default_rng(1)
    # Made up: three languages with syllables of their own and some in common.
    syllables = {"k": ["ka", "ko", "tak", "mi"], "s": ["shu", "esh", "ish", "mi"], "ø": ["øl", "nø", "går", "mi"]}

    def text(lang, n=30):
        return " ".join("".join(random.choice(syllables[lang], random.integers(1, 5))) for _ in range(n))

    rows = [(i, text(lang), lang) for i, lang in enumerate("ksø" * 60)] + [(None, "takoka", None), (None, None, "k"), (None, "", "s")]
    model = fit_languages(spark.createDataFrame(rows, "id long, text string, lang string"))
    fresh = [(lang, text(lang)) for lang in "ksø" * 30] + [("und", t) for t in (None, "", "12 !? ²", "\n")] + [("k", "TAKOKA, takka!" * 20_000)]
    table = spark.createDataFrame(fresh, "lang string, text string").selectExpr("*", "1 as score", "lang as row")
    found = identify_languages(table, model).collect()
    assert len(found) == len(fresh) and all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    halves = text("k", 12), text("s", 15), text("ø", 9)
    (mixed,) = identify_languages(spark.createDataFrame([(". ".join(halves),)], "text string"), model, spans=True).collect()
    spans = [(s["lang"], mixed["text"][s["start"] : s["end"]]) for s in mixed["spans"]]
    assert [lang for lang, _ in spans] == ["k", "s", "ø"] and mixed["lang_pred"] == "s"
    assert sum(abs(len(t) - len(h)) for (_, t), h in zip(spans, halves, strict=True)) <= 25
    untaught = fit_languages(table.limit(0))
    assert {(r["lang_pred"], r["score"]) for r in identify_languages(table, untaught).collect()} == {("und", 0.0)}
