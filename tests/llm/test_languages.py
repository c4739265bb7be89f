import numpy as np
import pytest

from shelfmart.llm.languages import language_mix, learn_profiles, trigram_slots
from shelfmart.llm.queries import document_languages
from tests.llm.rows import no_documents


def test_held_out_documents_get_their_language(spark, sf001):
    found = document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text"), "doc_id").collect()
    tested = [r for r in found if r.held_out and r.lang]
    assert len(tested) > 100
    assert sum(r.lang == r.lang_pred for r in tested) / len(tested) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_mixture_names_both_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = learn_profiles(docs, "text", "lang", "doc_id", rows_per_language=60)
    assert profiles.languages == ["de", "en", "es", "fr"]
    texts = {r.lang: r.text for r in docs.where("length(text) between 1500 and 2500").orderBy("doc_id").collect()}
    size = min(len(texts["en"]), len(texts["fr"]))
    found = dict(profiles.identify(texts["en"][:size] + " " + texts["fr"][:size]))
    assert found.keys() >= {"en", "fr"} and found["en"] + found["fr"] > 0.9 and abs(found["en"] - found["fr"]) < 0.3


def test_texts_without_letters_are_undetermined(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " 12 !?\n"), (4, "a"), (5, "the " * 100_000)], "doc_id long, text string")
    profiles = learn_profiles(docs, "text", "lang", "doc_id")
    rows = {r.doc_id: r.f for r in odd.select("doc_id", language_mix(odd, "text", profiles).alias("f")).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and [rows[i].score for i in (1, 2, 3)] == [0.0] * 3
    assert rows[4].lang_pred in profiles.languages and rows[5].lang_pred == "en"
    nothing = learn_profiles(no_documents(spark), "text", "lang", "doc_id")
    unknown = odd.select(language_mix(odd, "text", nothing)["lang_pred"].alias("l")).distinct().collect()
    assert [r.l for r in unknown] == ["und"]
    assert no_documents(spark).select(language_mix(odd, "text", profiles)).count() == 0


def test_too_many_languages_are_an_error(spark, monkeypatch):
    monkeypatch.setattr("shelfmart.llm.languages.MAX_LANGUAGES", 2)
    rows = spark.createDataFrame([(i, "text", str(i)) for i in range(3)], "doc_id long, text string, lang string")
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(rows, "text", "lang", "doc_id")


def test_trigrams_ignore_case_and_what_is_between_words():
    assert np.array_equal(trigram_slots("Ab, c!"), trigram_slots("\n ab   C"))
    assert len(trigram_slots("ab c")) == len([" ab", "ab ", "b c", " c "])
