"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use linear SVMs on hashed character n-grams. Within a family, each pair of languages has a one-vs-one
classifier, which can focus on the features that distinguish those two languages.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.llm.batches import add_columns, strings_from_offsets, utf8_bytes
from lodgebook.llm.linear import LinearClassifier, fit_calibrated, squared_hinge_loss
from lodgebook.llm.ngrams import SparseRows, character_ngrams, ngram_vectors, vectorize
from lodgebook.llm.samples import collect_examples, sample_labelled_examples

UNDETERMINED = "und"
MIN_SCORE = 0.5
SAMPLE_ROWS = 1_200
SAMPLE_CHARS = 4_000_000

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_NGRAM_ORDERS = (1, 2, 3)
_L2_PENALTY = 0.5
_EXCERPT_WORDS = (2, 4, 8)
_ONLY_LETTERS = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class FamilyClassifier:
    """A one-vs-rest classifier for the family, plus one-vs-one classifiers keyed by pairs of language indexes."""

    name: str
    languages: list[str]
    membership: LinearClassifier
    duels: Mapping[tuple[int, int], LinearClassifier]

    def choose(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes and its lowest pairwise probability, which breaks ties."""
        votes = np.zeros((len(self.languages), len(vectors)))
        min_probs = np.ones((len(self.languages), len(vectors)))
        for (i, j), classifier in self.duels.items():
            prob = classifier.probability(vectors)
            votes[i] += prob >= 0.5
            votes[j] += prob < 0.5
            min_probs[i], min_probs[j] = np.minimum(min_probs[i], prob), np.minimum(
                min_probs[j], 1 - prob
            )
        predictions = np.argmax(2 * votes + min_probs, axis=0)
        return (
            np.array(self.languages, object)[predictions],
            min_probs[predictions, np.arange(len(vectors))],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: list[FamilyClassifier]

    def __call__(self, texts: pa.StringArray) -> dict:
        """Compute the `identify_languages` output columns for a batch of texts."""
        languages, family_names = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            vectors = _featurize(texts)
            family_probs = np.stack(
                [family.membership.probability(vectors) for family in self.families]
            ).clip(1e-12)
            best_family = np.where(
                _has_letter(texts), np.argmax(family_probs, axis=0), -1
            )
            scores = np.where(
                best_family >= 0, family_probs.max(axis=0) / family_probs.sum(axis=0), 0
            )
            for family_idx, family in enumerate(self.families):
                mask = best_family == family_idx
                languages[mask], confidence = family.choose(vectors.take(mask))
                family_names[mask], scores[mask] = (
                    family.name,
                    scores[mask] * confidence,
                )
        return {"lang_pred": languages, "score": scores, "family": family_names}


def train_language_model(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`.

    Uses at most `sample_rows` full texts and `sample_chars` characters in total. Languages are sampled round-robin;
    allow about 300 rows per language. Rows with no `doc_id`, no `lang` or no letters are ignored. The sample is
    augmented with short excerpts of each text, so that scores stay calibrated for short texts.
    """
    texts, labels = collect_examples(
        sample_labelled_examples(docs, "lang", sample_rows, balanced=True), sample_chars
    )
    texts += [
        _extract_excerpt(text, num_words)
        for num_words in _EXCERPT_WORDS
        for text in texts
    ]
    has_letter = _has_letter(pa.array(texts, pa.string()))
    labels = np.array(labels * (1 + len(_EXCERPT_WORDS)), object)[has_letter]
    vectors = vectorize(texts, _featurize).take(has_letter)

    def fit_svm(
        positive_labels: list[str], included_labels: Collection[str]
    ) -> LinearClassifier:
        mask = np.isin(labels, list(included_labels))
        return fit_calibrated(
            vectors.take(mask),
            np.isin(labels[mask], positive_labels),
            squared_hinge_loss,
            _L2_PENALTY,
        )

    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    def fit_family(name: str, languages: list[str]) -> FamilyClassifier:
        pairs = combinations(range(len(languages)), 2)
        pairwise_classifiers = {
            (i, j): fit_svm([languages[i]], (languages[i], languages[j]))
            for i, j in pairs
        }
        return FamilyClassifier(
            name, languages, fit_svm(languages, set(labels)), pairwise_classifiers
        )

    return LanguageModel(
        [fit_family(name, languages) for name, languages in languages_by_family.items()]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `family` and a `score` between 0 and 1, replacing existing columns with those names.

    Predictions use the full `text` and no other column. The result is `und` with score 0 if the text is null or has no
    letters, or if the model had no training examples. Exact ties are broken alphabetically. Duplicate rows get
    identical results, and empty input produces empty output.
    """
    return add_columns(
        docs, "text", "lang_pred string, score double, family string", model
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows whose predicted language scores at least `min_score` and is in `wanted`, if given.

    A model with no training examples cannot score texts, so the score check then only rejects texts without letters.
    """
    scored = identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    scored = scored.filter(
        is_identified if model.families else F.col("text").rlike(r"\p{L}")
    )
    return (
        scored
        if wanted is None
        else scored.filter(F.col("lang_pred").isin(list(wanted)))
    ).select("row.*")


def _has_letter(texts: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _featurize(texts: pa.StringArray) -> SparseRows:
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    letters = strings_from_offsets(
        np.frombuffer(data.tobytes().translate(_ONLY_LETTERS), np.uint8), offsets
    )
    return ngram_vectors(len(texts), *character_ngrams(letters, _NGRAM_ORDERS))


def _extract_excerpt(text: str, num_words: int) -> str:
    words = text.split()
    start = max(len(words) - num_words, 0) * num_words // (num_words + 3)
    return " ".join(words[start : start + num_words])
