"""Rule-based quality filtering: a table of thresholds, compiled into built-in expressions over each text.

There is no shuffle and no user function. The kinds of rule follow Rae et al., "Scaling language
models", 2021, appendix A.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.evaluation import evaluate_once
from shelfstream.llm.columns import has_word, let, unique_column_name, split_words

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be this by are at from have not
    de la le et les des en un du que une pour est qui dans par sur au pas avec il ne
    der die und den von zu das mit sich für auf im ist nicht dem ein eine als auch es
    el y los se del las por con no una su para al lo como más pero
    """.split())
_SYMBOL = "[#*$%&|<>]"
_BULLET = r"^\s*[-*•‣◦]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityThreshold:
    """A text fails if `measure`, divided by `per` if given, is below `least` or above `most`.

    A ratio says little about a tiny text, so it is judged only once `per` reaches `judged_from`.
    """

    name: str
    measure: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")
    judged_from: int = 1

    def fails(self, measures: Column) -> Column:
        size = measures[self.per] if self.per else F.lit(1)
        return (size >= self.judged_from) & ~F.try_divide(
            measures[self.measure], size
        ).between(self.least, self.most)


BASE_THRESHOLDS = (
    QualityThreshold("too_short", "n_words", least=10),
    QualityThreshold("repeated_phrases", "n_repeat_words", "n_words", most=0.2),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    QualityThreshold("word_length", "word_chars", "n_words", least=2.5, most=12),
    QualityThreshold("symbols", "n_symbols", "n_words", most=0.1),
    QualityThreshold(
        "few_stop_words", "n_stop_words", "n_words", least=0.05, judged_from=30
    ),
    QualityThreshold("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    QualityThreshold("short_lines", "n_words", "n_lines", least=3, judged_from=5),
    QualityThreshold(
        "bullet_lines", "n_bullet_lines", "n_lines", most=0.9, judged_from=5
    ),
    QualityThreshold(
        "cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.3, judged_from=5
    ),
)


def assess_quality(
    text: Column,
    thresholds: Sequence[QualityThreshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """A struct of the text's `measures`, the names of its `failed_rules`, and `kept` if it fails none."""

    def judge(measures: Column) -> Column:
        verdicts = F.array(
            *(F.when(rule.fails(measures), rule.name) for rule in thresholds)
        )
        failed = F.array_compact(verdicts).cast("array<string>")
        return F.struct(
            measures.alias("measures"),
            failed.alias("failed_rules"),
            (F.size(failed) == 0).alias("kept"),
        )

    return let(
        let(
            F.coalesce(text, F.lit("")),
            lambda whole: _compute_metrics(whole, stop_words),
        ),
        judge,
    )


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[QualityThreshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """`docs` with the measures of their whole `text`, `failed_rules` and `kept`.

    Every row is judged by itself, so repeated rows stay repeated and an empty table stays empty. A null text
    is an empty one: all its measures are 0. A value exactly on a threshold passes. The new columns replace any
    of the same name.
    """
    name = unique_column_name(docs, "assessment")
    judged = docs.withColumn(
        name, evaluate_once(assess_quality(F.col("text"), thresholds, stop_words))
    )
    fields = [
        f"measures.{measure}" for measure in judged.select(f"{name}.measures.*").columns
    ]
    added = {
        field.split(".")[-1]: F.col(f"{name}.{field}")
        for field in (*fields, "failed_rules", "kept")
    }
    return judged.withColumns(added).drop(name)


def _compute_metrics(text: Column, stop_words: Sequence[str]) -> Column:
    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), has_word)
    return let(
        split_words(text),
        lambda words: let(lines, lambda filled: measure(words, filled)),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Windows are sorted only if two of their hashes agree."""

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + ahead) for ahead in range(_WINDOW_WORDS)]

    def repeated(ordered: Column) -> Column:
        def equals_neighbour(entry: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (entry.phrase == before.phrase) | (entry.phrase == after.phrase)

        return F.sort_array(F.filter(ordered, equals_neighbour).start)

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    n_windows = F.size(words) - (_WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(0), n_windows - 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(*window(start)))
    phrases = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *window(i)).alias("phrase"), i.alias("start")
        ),
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(let(let(F.sort_array(phrases), repeated), covered))
    )
