"""Russian stop words and stemming, following the Snowball stemmer (Porter, 2001)."""

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snowball's 159 Russian stop words.
STOP_WORDS = """
    и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее мне
    было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был него
    до вас нибудь опять уж вам сказал ведь там потом себя ничего ей может они тут где есть надо ней
    для мы тебя их чем была сам чтоб без будто человек чего раз тоже себе под жизнь будет ж тогда
    кто этот говорил того потому этого какой совсем ним здесь этом один почти мой тем чтобы нее
    кажется сейчас были куда зачем сказать всех никогда сегодня можно при наконец два об другой
    хоть после над больше тот через эти нас про всего них какая много разве сказала три эту моя
    впрочем хорошо свою этой перед иногда лучше чуть том нельзя такой им более всегда конечно всю
    между
""".split()

# Snowball's Russian vowels and suffixes. AFTER_A suffixes only match when preceded by а or я.
VOWELS = "аеиоуыэюя"
GERUND_AFTER_A = "в вши вшись"
GERUND = "ив ивши ившись ыв ывши ывшись"
ADJECTIVE = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
PARTICIPLE_AFTER_A = "ем нн вш ющ щ"
PARTICIPLE = "ивш ывш ующ"
REFLEXIVE = "ся сь"
VERB_AFTER_A = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно"
VERB = "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю"
NOUN = "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я"
SUPERLATIVE = "ейш ейше"
DERIVATIONAL = "ост ость"

_STOP_LIST = ", ".join(f"'{word}'" for word in STOP_WORDS)

# Every stemming step only strips suffixes, so on the reversed word the steps combine into a single
# regex anchored at the start, with the RV and R2 regions expressed as lookaheads.
_V, _C = f"[{VOWELS}]", f"[^{VOWELS}]"
_IN_RV = f"{_C}*+{_V}"
_IN_R2 = f"{_V}*+{_C}++{_V}++{_C}++{_V}"


def _build_trie_pattern(strings: list[str]) -> str:
    """Build a regex that prefers the longest match among `strings` and tests each shared prefix once."""
    by_first_letter = groupby(
        sorted(filter(None, strings)), key=lambda string: string[0]
    )
    branches = [
        letter + _build_trie_pattern([string[1:] for string in group])
        for letter, group in by_first_letter
    ]
    if "" in strings:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _build_suffix_pattern(suffixes: str, lookahead: str = _IN_RV) -> str:
    return f"(?:{_build_trie_pattern([suffix[::-1] for suffix in suffixes.split()])}(?={lookahead}))"


def _build_suffix_alternation(suffixes: str, after_a_suffixes: str) -> str:
    return f"(?:{_build_suffix_pattern(suffixes)}|{_build_suffix_pattern(after_a_suffixes, '[ая]' + _IN_RV)})"


_ADJECTIVAL = f"{_build_suffix_pattern(ADJECTIVE)}{_build_suffix_alternation(PARTICIPLE, PARTICIPLE_AFTER_A)}?+"
_INFLECTION = f"{_build_suffix_pattern(REFLEXIVE)}?+(?:{_ADJECTIVAL}|{_build_suffix_alternation(VERB, VERB_AFTER_A)}|{_build_suffix_pattern(NOUN)})?+"
_REVERSED_STEM_PATTERN = (
    f"^(?>{_build_suffix_alternation(GERUND, GERUND_AFTER_A)}|{_INFLECTION})"
    f"{_build_suffix_pattern('и')}?+"
    f"{_build_suffix_pattern(DERIVATIONAL, _IN_R2)}?+"
    f"(?>{_build_suffix_pattern('ь')}|{_build_suffix_pattern(SUPERLATIVE)}?+{_build_suffix_pattern('н', 'н' + _IN_RV)}?+)"
    "(.*)"
)


def is_stop_word(word: str) -> Column:
    """Check whether the value in the named column is a stop word."""
    return F.expr(f"{word} IN ({_STOP_LIST})")


def mask_stop_words(words_col: str) -> Column:
    """Replace stop words in an array column with null, preserving the positions of the other words."""
    return F.expr(
        f"transform({words_col}, word -> IF(word IN ({_STOP_LIST}), NULL, word))"
    )


def fold_yo(text: Column | str) -> Column:
    """Replace ё with е in text that is already lowercase."""
    return F.replace(text, F.lit("ё"), F.lit("е"))


def stem(word: Column | str) -> Column:
    """Return the stem of a lowercase word.

    A suffix needs a Cyrillic vowel earlier in the word, so the regex is skipped for tokens with fewer
    than two multi-byte characters, such as numbers, Latin words and single letters.
    """
    normalized = fold_yo(word)
    stemmed = F.reverse(
        F.regexp_extract(F.reverse(normalized), _REVERSED_STEM_PATTERN, 1)
    )
    return F.when(F.octet_length(word) - F.length(word) >= 2, stemmed).otherwise(
        normalized
    )
