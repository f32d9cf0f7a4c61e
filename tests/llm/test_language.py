import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgebook.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents

# Synthetic languages, mostly under real codes: three closely related, and two outside any listed family.
SYLLABLES = {
    "es": "ra la co mi do ción",
    "pt": "ra la co mi do ção",
    "it": "ra la co mi do zione",
    "el": "κα λη με ρα",
    "qq": "wh th sh ing",
}


def generate_sentence(language: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(25)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_sentence(language, seed), language)
        for seed, language in enumerate(list(SYLLABLES) * 15)
    ]
    rows += [
        (None, "no id", "xx"),
        (100, None, "xx"),
        (101, "123", "xx"),
        (102, "no label", None),
        rows[0],
    ]
    return train_language_model(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )


def test_pairwise_classifiers_distinguish_languages_within_family(model):
    family_structure = {
        family.name: (family.languages, len(family.duels)) for family in model.families
    }
    assert family_structure == {
        "romance": (["es", "it", "pt"], 3),
        "el": (["el"], 0),
        "qq": (["qq"], 0),
    }
    languages = list(SYLLABLES) * 20
    predictions = model(
        pa.array(
            [
                generate_sentence(language, 1000 + seed).upper()
                for seed, language in enumerate(languages)
            ]
        )
    )
    assert list(predictions["lang_pred"]) == languages
    assert 0.6 < predictions["score"].min() and predictions["score"].max() <= 1


def test_prediction_uses_entire_text(model):
    text = generate_sentence("el", 1) * 40 + generate_sentence("qq", 2) * 4000
    assert model(pa.array([text]))["lang_pred"][0] == "qq"


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀")]
    predictions = identify_languages(
        documents(spark, rows, "score", "lang_pred"), model
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    } == dict.fromkeys([1, 9001, 9002, 9003], 0)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_filter_keeps_only_requested_languages(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_sentence("pt", 500)),
            (2, generate_sentence("es", 501)),
            (3, None),
        ],
        "score",
    )
    assert [
        (row.doc_id, row.score)
        for row in filter_by_language(docs, model, wanted={"pt"}).collect()
    ] == [(1, "theirs")]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "42")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    empty_model = train_language_model(docs)
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]
