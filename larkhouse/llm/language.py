"""Language identification by hierarchical classification.

A text is first assigned to a language family, and then to a language within that family. Both levels train one linear
support vector machine (SVM) per pair of classes, so each SVM only has to separate two classes.
The features are hashed counts of byte n-grams over the whole text.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.llm.svm import fit_svm
from larkhouse.llm.texts import iter_text_blocks, map_texts
from larkhouse.operators.frames import with_column, with_struct_fields
from larkhouse.sources.literals import create_local_df

UNDETERMINED = "und"
HAS_LETTER = r"text RLIKE r'\p{L}'"

# ISO 639-1 codes by family. An unlisted label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Log-odds per unit of margin, so that a text on the margin boundary scores 0.99.
_LOGIT_SCALE = math.log(99)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one SVMs with a row of ``weights`` per pair of ``classes``. A positive margin predicts the first class."""

    classes: Sequence[str]
    weights: np.ndarray

    def winner(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence from its smallest margin, which also breaks ties."""
        margins: list[list[float]] = [[] for _ in self.classes]
        pairs = combinations(range(len(self.classes)), 2)
        for (i, j), margin in zip(
            pairs, (self.weights[:, indices] @ values).tolist(), strict=True
        ):
            margins[i].append(margin)
            margins[j].append(-margin)
        scores = [
            (sum(margin > 0 for margin in row), min(row, default=math.inf))
            for row in margins
        ]
        best = scores.index(max(scores))
        return (
            self.classes[best],
            (1 + math.tanh(_LOGIT_SCALE * scores[best][1] / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over language ``families``, plus one classifier per family over its ``languages``."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: bytes) -> tuple[str, str | None, float]:
        """Return a text's language, its family, and the product of both levels' confidences."""
        if not self.languages or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, None, 0.0
        features = ngram_features(text)
        family, family_score = self.families.winner(*features)
        language, language_score = self.languages[family].winner(*features)
        return language, family, family_score * language_score


def ngram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector (indices, values) of the square roots of hashed n-gram relative frequencies."""
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    for block in iter_text_blocks(text):
        words = (
            block.decode(errors="replace")
            .lower()
            .encode()
            .translate(_LETTERS_ONLY)
            .split()
        )
        ngrams = [
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
        ]
        for length in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][length:])
        counts += np.bincount(
            np.concatenate(ngrams) * _HASH_FACTOR >> 32 - _FEATURE_BITS,
            minlength=len(counts),
        )
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / counts[indices].sum(), dtype=np.float32)


def fit_language_model(
    labelled_docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_class: int = 1000,
    max_languages: int = 200,
) -> LanguageModel:
    """Train on deduplicated ``text`` and ``lang`` pairs, skipping rows with no label or no letters.

    Each SVM is fitted in its own task, on at most ``examples_per_class`` untruncated texts per class. Texts with the
    smallest hashes are sampled, so the model does not depend on ids or partitioning. To bound the model size, more than
    ``max_languages`` labels raise ``ValueError``. With no labels, the model predicts ``und`` for every text.
    """
    valid_docs = labelled_docs.filter(f"lang IS NOT NULL AND {HAS_LETTER}").selectExpr(
        "string(lang) AS lang", "text", "xxhash64(text) AS hash"
    )
    text_counts = dict(
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("hash"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(text_counts):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    # Each level maps its class labels to the languages they cover.
    levels = [
        languages_by_family,
        *(
            {language: [language] for language in group}
            for group in languages_by_family.values()
        ),
    ]
    class_pairs = [pair for level in levels for pair in combinations(level.values(), 2)]
    svm_weights = iter(
        _fit_pairwise_svms(
            _sample_per_language(valid_docs, text_counts, examples_per_class),
            class_pairs,
            examples_per_class,
        )
    )

    def build_classifier(classes: list[str]) -> OneVsOneClassifier:
        weights = [next(svm_weights) for _ in combinations(classes, 2)]
        return OneVsOneClassifier(
            classes, np.array(weights, np.float32).reshape(-1, 1 << _FEATURE_BITS)
        )

    family_classifier, *language_classifiers = (
        build_classifier(list(level)) for level in levels
    )
    return LanguageModel(
        family_classifier,
        dict(zip(languages_by_family, language_classifiers, strict=True)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``family`` and a ``score`` between 0 and 1, using only the text and without a shuffle.

    A text that is null or has no letters gets ``und``, a null family and score 0. Exact ties go to the class whose
    first language sorts first. Duplicate texts get the same prediction regardless of id. Long texts are not truncated,
    empty input returns no rows, and existing columns with the output names are overwritten.
    """
    return with_struct_fields(
        docs,
        map_texts(
            model.predict, "struct<lang_pred: string, family: string, score: double>"
        ),
    )


def _sample_per_language(
    docs: DataFrame, text_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample the lowest-hash texts of each language and return their ``features`` and rank (``place``).

    A hash threshold prefilters to about twice the limit, which avoids shuffling or sorting all of a language's texts.
    """
    fractions = [
        (language, 2 * (limit + 10) / max(count, 1))
        for language, count in text_counts.items()
    ]
    fractions_df = F.broadcast(
        create_local_df(docs.sparkSession, fractions, "lang string, share double")
    )
    sampled = (
        docs.join(fractions_df, "lang")
        .filter("hash / pow(2, 64) + 0.5 <= share")
        .select("lang", "hash", "text")
    )

    def encode_features(text: bytes) -> tuple[bytes, bytes]:
        indices, values = ngram_features(text)
        return indices.astype(np.uint16).tobytes(), values.tobytes()

    features = map_texts(
        encode_features, "struct<indices: binary, values: binary>"
    ).alias("features")
    features_df = sampled.distinct().select("lang", "hash", features)
    return with_column(
        features_df, "place", "row_number() OVER (PARTITION BY lang ORDER BY hash)"
    )


def _fit_pairwise_svms(
    sample: DataFrame, class_pairs: Sequence[tuple[list[str], list[str]]], limit: int
) -> list[np.ndarray]:
    """Fit one SVM per pair of classes. Each class's example limit is split evenly across its languages."""
    quotas = [
        (language, pair_id, sign, max(1, limit // len(languages)))
        for pair_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair, strict=True)
        for language in languages
    ]
    quotas_df = F.broadcast(
        create_local_df(
            sample.sparkSession, quotas, "lang string, number int, sign int, quota int"
        )
    )

    def fit_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("place", "ascending")])
        examples = [
            (
                np.frombuffer(vector["indices"], np.uint16).astype(np.intp),
                np.frombuffer(vector["values"], np.float32),
            )
            for vector in table["features"].to_pylist()
        ]
        weights, converged = fit_svm(
            examples, table["sign"].to_pylist(), 1 << _FEATURE_BITS
        )
        return pa.table(
            {
                "number": table["number"][:1],
                "weights": [np.float32(weights).tobytes()],
                "done": [converged],
            }
        )

    examples_by_pair = (
        sample.join(quotas_df, "lang").filter("place <= quota").groupBy("number")
    )
    svms = sorted(
        examples_by_pair.applyInArrow(
            fit_pair, "number int, weights binary, done boolean"
        ).collect()
    )
    if unconverged := [class_pairs[svm.number] for svm in svms if not svm.done]:
        warnings.warn(
            f"the machines for {unconverged} did not converge",
            RuntimeWarning,
            stacklevel=3,
        )
    return [np.frombuffer(svm.weights, np.float32) for svm in svms]
