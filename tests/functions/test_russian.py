from random import Random

from pyspark.ml.feature import StopWordsRemover

from lodgebook.functions import russian
from tests.support import brute_force
from tests.support.rows import make_df

# word:stem pairs from the algorithm's published sample vocabulary, plus one case for each later step.
KNOWN_STEMS = """
    вавиловка:вавиловк вагнера:вагнер вагонов:вагон вагоном:вагон важная:важн важнее:важн важнейшие:важн
    важнейшими:важн важничал:важнича важности:важност важностью:важност вазах:ваз валандался:валанда
    валериановых:валерианов валерию:валер валетами:валет валился:вал вальдшнепа:вальдшнеп валяется:валя
    валялась:валя валять:валя валяются:валя вами:вам павел:павел павильонам:павильон павлиний:павлин
    павлиньи:павлин павловна:павловн павловной:павловн пагубная:пагубн падает:пада падаю:пада падают:пада
    падающего:пада падение:паден падении:паден падений:паден падет:падет падший:падш паек:паек пакости:пакост
    пал:пал палаты:палат палец:палец пальто:пальт пальцами:пальц
    возможностями:возможн проснувшись:проснувш открыв:откр старинный:старин жильё:жил ё:е я:я wi:wi 31,5:31,5
"""


def stem_words(spark, vocabulary):
    return dict(
        make_df(spark, "word string", zip(vocabulary))
        .select("word", russian.stem("word"))
        .collect()
    )


def test_known_stems(spark):
    expected = dict(pair.split(":") for pair in KNOWN_STEMS.split())
    assert stem_words(spark, expected) == expected


def test_regex_stemmer_matches_stepwise_reference(spark):
    suffix_groups = [
        russian.GERUND_AFTER_A,
        russian.GERUND,
        russian.ADJECTIVE,
        russian.PARTICIPLE_AFTER_A,
        russian.PARTICIPLE,
    ]
    suffix_groups += [
        russian.REFLEXIVE,
        russian.VERB_AFTER_A,
        russian.VERB,
        russian.NOUN,
        russian.SUPERLATIVE,
    ]
    suffix_groups += [russian.DERIVATIONAL, "а я н нн и ь ё"]
    rng = Random(1)
    vocabulary = {
        rng.choice(["", "ст", "о", "да", "бор", "колод", "5x"])
        + "".join(
            rng.choice(rng.choice(suffix_groups).split())
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(40_000)
    }
    mismatches = {
        word: stem
        for word, stem in stem_words(spark, vocabulary).items()
        if stem != brute_force.stem(word)
    }
    assert not mismatches


def test_stop_words_are_superset_of_spark_defaults(spark):
    assert len(set(russian.STOP_WORDS)) == 159
    assert set(StopWordsRemover.loadDefaultStopWords("russian")) < set(
        russian.STOP_WORDS
    )


def test_stop_words_are_masked_with_null_before_character_folding(spark):
    df = make_df(spark, "words array<string>", [(["мы", "рады", "еще", "ещё"],)])
    assert df.select(russian.mask_stop_words("words")).first()[0] == [
        None,
        "рады",
        None,
        "ещё",
    ]
