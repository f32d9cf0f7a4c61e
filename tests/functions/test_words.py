from random import Random

from lodgebook.functions.words import words
from tests.support import brute_force
from tests.support.rows import make_df


def split(spark, texts):
    return {
        text: tokens
        for text, tokens in make_df(spark, "text string", zip(texts))
        .select("text", words("text"))
        .collect()
    }


def test_known_word_boundaries(spark):
    expected = {
        "Мини-холодильник, 30 кв.м.": ["мини", "холодильник", "30", "кв.м"],
        "балконами.Площадь 31,5; 3.4": ["балконами.площадь", "31,5", "3.4"],
        "Chef's table в 14:00": ["chef's", "table", "в", "14", "00"],
        "секция\N{NO-BREAK SPACE}3\\31а": ["секция", "3", "31а"],
        "ЁЛКА чаи\N{COMBINING BREVE}ныи\N{COMBINING BREVE}": [
            "ёлка",
            "чаи\N{COMBINING BREVE}ныи\N{COMBINING BREVE}",
        ],
        "д.5 5.д а,б __ _а_": ["д", "5", "5", "д", "а", "б", "_а_"],
        "客室ホテルroom": ["客", "室", "ホテル", "room"],
        "?! — «»": [],
        "": [],
        None: None,
    }
    assert split(spark, expected) == expected


def test_random_text_follows_unicode_word_boundary_rules(spark):
    rng = Random(1)
    alphabet = "аЯёzQé19٣  .,:;'’\"-_\\\n·客のカーאבก"
    alphabet += (
        "\N{COMBINING BREVE}\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{NO-BREAK SPACE}"
    )
    texts = {"".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(6000)}
    mismatches = {
        text: tokens
        for text, tokens in split(spark, texts).items()
        if tokens != brute_force.words(text)
    }
    assert not mismatches


def test_very_long_words_are_not_split(spark):
    texts = ["я" * 100_000, "а.б" * 40_000, "1а_" * 40_000]
    assert split(spark, [*texts, "_" * 100_000]) == {text: [text] for text in texts} | {
        "_" * 100_000: []
    }
