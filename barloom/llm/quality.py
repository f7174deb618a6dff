"""Quality filtering: fixed base rules, then robust outlier detection per language and source. Uses only SQL functions.

The texts are scanned once to build a narrow table of counts. Model fitting and scoring both run on that table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from barloom.functions.frames import extend, project, project_with_barrier
from barloom.functions.sql import array_of, literal
from barloom.llm.frames import (
    DOC_KEY,
    TEXT,
    apply_doc_results,
    let,
    materialize,
    unique_column_name,
)
from barloom.llm.robust import chi_square_quantile, fit_mcd, squared_distance

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each statistic, transformed to be roughly normal, to the minimum scale assumed for it within a cohort.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.07,
    "sqrt(n_repeat_words / n_words)": 0.2,
    "sqrt(n_dup_lines / n_lines)": 0.25,
}

# A document is scored against the first of these cohorts that is large enough. Null is treated as a regular key value.
COHORT_KEYS = (
    "xxhash64(2, lang, lang IS NULL, source, source IS NULL)",
    "xxhash64(1, lang, lang IS NULL)",
    "0L",
)
ROW_VARIANT_KEY = f"xxhash64({TEXT}, {COHORT_KEYS[0]})"


@dataclass(frozen=True)
class QualitySettings:
    """Filter thresholds. ``false_alarm`` is the fraction of a normally distributed cohort beyond the distance cutoff."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_cohort: int = 50
    support: float = 0.75
    false_alarm: float = 1e-6


def compute_text_statistics(docs: DataFrame, keep_columns: list[str]) -> DataFrame:
    """Return ``keep_columns`` and counts computed over each full text. Words are split on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    any word trigram that occurs more than once in the text.
    """
    token_exprs = {
        "body": TEXT,
        "words": rf"regexp_extract_all({TEXT}, r'\S+', 0)",
        "lines": rf"filter(split({TEXT}, '\n'), line -> line RLIKE r'\S')",
    }
    sorted_trigrams = (
        "sort_array(transform(sequence(0, size(words) - 3), "
        "at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS phrase, at AS start)))"
    )
    duplicate_indices = "filter(sequence(1, size(sorted) - 1), at -> sorted[at].phrase = sorted[at - 1].phrase)"
    word_positions = array_of(
        f"sorted[at - {lag}].start + {offset}" for lag in (0, 1) for offset in range(3)
    )
    repeated_word_count = let(
        "sorted",
        sorted_trigrams,
        f"size(array_distinct(flatten(transform({duplicate_indices}, at -> {word_positions}))))",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "char_length(array_join(words, ''))",
        "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(words) < 4, 0, {repeated_word_count})",
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(body, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(body, r'[^\p{L}\s\p{M}]')",
    }
    tokenized = project_with_barrier(docs, keep_columns, token_exprs)
    return project_with_barrier(
        tokenized,
        keep_columns,
        {name: f"cast({expr} AS bigint)" for name, expr in count_exprs.items()},
    )


def score_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return ``doc_id``, the base counts, ``base_failed``, ``kept`` and ``distance`` for each row.

    The input must have ``lang`` and ``source`` columns. A text fails the base rules if it has too few words or too many
    in repeated trigrams; null and empty texts always fail. The remaining texts form the cohorts, and are kept unless
    their squared Mahalanobis ``distance`` from their cohort's minimum covariance determinant estimate exceeds the cutoff.
    A language and source pair with too few documents falls back to the language estimate, then to the corpus estimate.
    If no estimate is available, the distance is null and the text is kept.

    A null language or source forms its own cohort. Duplicate rows are all counted and get the same result, regardless
    of their ids. Other columns are dropped.
    """
    return _apply_quality_rules(docs, settings).select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, unchanged."""
    rejected = (
        _apply_quality_rules(docs, settings)
        .filter("NOT kept")
        .selectExpr(f"{DOC_KEY} AS doc", "variant")
        .distinct()
    )
    passed_col = unique_column_name(docs, "passed")
    flagged = apply_doc_results(
        docs,
        rejected,
        lambda result_col: {passed_col: isnull(result_col)},
        ROW_VARIANT_KEY,
    )
    return flagged.filter(passed_col).drop(passed_col)


def _apply_quality_rules(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    keys = {"variant": ROW_VARIANT_KEY, "cohorts": array_of(COHORT_KEYS)}
    counts = compute_text_statistics(
        project(docs, ["doc_id", "text"], keys), ["doc_id", *keys]
    )
    base_failed = f"n_words < {max(settings.min_words, 1)} OR 100 * n_repeat_words > {settings.max_repeat_percent} * n_words"
    feature_vector = array_of(
        f"{statistic} / {literal(min_scale)}"
        for statistic, min_scale in STATISTICS.items()
    )
    columns = {
        "base_failed": base_failed,
        "point": f"IF({base_failed}, NULL, {feature_vector})",
        "spread": "xxhash64(doc_id, variant)",
    }
    stats = materialize(extend(counts, columns), "text-statistics")

    n_features = len(STATISTICS)
    points = stats.filter("NOT base_failed").selectExpr(
        "explode(cohorts) AS cohort", "spread", "point"
    )
    models = fit_mcd(points, n_features, settings.min_cohort, settings.support)
    stats = extend(stats, {"distance": "double(NULL)"})
    for level in range(len(COHORT_KEYS)):
        with_model = models.attach(extend(stats, {"cohort": f"cohorts[{level}]"}))
        stats = with_model.withColumn(
            "distance", F.expr(f"coalesce(distance, {squared_distance(n_features)})")
        )
        stats = stats.drop("cohort", "model")
    cutoff = literal(chi_square_quantile(1 - settings.false_alarm, n_features))
    return extend(
        stats, {"kept": f"NOT base_failed AND coalesce(distance <= {cutoff}, true)"}
    )
