"""Judge documents by fixed rules and by how far their make-up is from any known language, with built-in functions only.

Two histograms describe a text: its characters by class, and its words by whether they are one of a language's
commonest. Each is compared with the language's own by Jensen-Shannon distance, which runs from 0 to 1.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.expressions import WORD, bind, array_sum
from feedwright.llm.frames import spread, prepare_texts

SYMBOL = "[#*$%&|<>]"
# Besides plain letters and white space: capitals, digits, prose punctuation, exclamations and symbols.
# Whatever is left over forms a last class.
RARE_CLASSES = (r"[\p{Lu}\p{Lt}]", r"\p{N}", r"[\p{P}&&[^!?#*%\&]]", "[!?]", SYMBOL)
MAX_LANGUAGES = 1000

_PLAIN_LETTER = r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]"
_FUNCTION_WORD = rf"(?:^|\s)({_PLAIN_LETTER}{{1,5}}+)(?!\S)"
_REFERENCE_TYPE = "struct<lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>>"


@dataclass(frozen=True)
class LanguageReference:
    """What ordinary text in a language looks like. `word_shares` are the shares of `words` among all its words."""

    lang: str | None
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """The limits. Short texts are guarded twice, because their histograms are mostly noise.

    A histogram of fewer than `min_histogram_items` characters or words is not judged. Above that, the squared limit
    is widened by `noise_allowance` times the divergence that sampling alone gives at the text's length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.18
    max_word_distance: float = 0.3
    min_histogram_items: int = 100
    noise_allowance: float = 1.5


def fit_references(docs: DataFrame, common_words: int = 20) -> list[LanguageReference]:
    """One reference for each `lang` of `docs`, a null one included, from all their texts.

    Class shares are medians over documents, so a minority of junk does not shift them. The common words are the most
    frequent short uncapitalised ones; ties go by code point. Texts without words count for nothing. More than
    `MAX_LANGUAGES` values of `lang` are refused, which bounds what is gathered here and sent to the tasks.
    """
    docs = spread(docs.select("lang", "text")).where(F.col("text").rlike(WORD))
    counted = docs.withColumns(
        {"counts": _class_counts(F.col("text")), "length": F.length("text")}
    )
    # Rounded shares take few values, so the exact median has a small state.
    medians = [
        F.median(F.round(F.col("counts")[i] / F.col("length"), 3))
        for i in range(len(RARE_CLASSES) + 3)
    ]
    classes = counted.groupBy("lang").agg(
        F.array(*medians).alias("shares"),
        F.sum(F.regexp_count("text", F.lit(WORD))).alias("n_words"),
    )
    languages = classes.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot name languages"
        )

    uses = docs.select(
        "lang",
        F.explode_outer(F.regexp_extract_all("text", F.lit(_FUNCTION_WORD), 1)).alias(
            "word"
        ),
    )
    place = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.isnull("word"), F.desc("count"), "word")
    )
    ranked = uses.groupBy("lang", "word").count().withColumn("place", place)
    commonest = sorted(
        ranked.where(F.col("place") <= common_words).collect(),
        key=lambda row: row.place,
    )

    references = []
    for language in languages:
        own = [
            row
            for row in commonest
            if row.lang == language.lang and row.word is not None
        ]
        shares = [share / (sum(language.shares) or 1) for share in language.shares]
        word_shares = [row["count"] / language.n_words for row in own]
        references.append(
            LanguageReference(
                language.lang, shares, [row.word for row in own], word_shares
            )
        )
    return references


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Counts, distances and the verdict `kept` for each row of `docs`, from its whole text and without a shuffle.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a word that equal an earlier line)
    and `n_repeat_words` (words inside a three-word window that occurs twice). `base_failed` marks texts that are too
    short or too repetitive. Any other text is kept if it is near some reference in both histograms, so a wrong or null
    `lang` does no harm. `nearest_lang`, `class_distance` and `word_distance` describe the best fit; ties go to the
    first language by name. Without references these are null and only the fixed rules apply.

    A null or empty text has counts of zero and fails. Repeated rows and null ids each get their own row, other columns
    are ignored, and an empty table gives an empty result.
    """
    text = F.col("text")

    def measure(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            _count_repeated_lines(text).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            _best_fit(text, words, references, rules).alias("fit"),
        )

    measures = bind(F.regexp_extract_all(text, F.lit(WORD), 0), measure)
    measured = prepare_texts(docs).select("doc_id", F.inline(F.array(measures)))
    n_words = F.col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return measured.select(
        *measured.columns[:-1],
        failed.alias("base_failed"),
        (~failed & F.coalesce(F.col("fit.strain") <= 1, F.lit(True))).alias("kept"),
        "fit.nearest_lang",
        "fit.class_distance",
        "fit.word_distance",
    )


def jensen_shannon(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance between two arrays of shares, in base 2."""

    def term(p: Column, q: Column) -> Column:
        return sum(
            F.when(share > 0, share * F.log2(2 * share / (p + q))).otherwise(0.0)
            for share in (p, q)
        )

    return F.sqrt(
        F.greatest(array_sum(F.zip_with(left, right, term), "double") / 2, F.lit(0.0))
    )


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _repeated_words(words: Column) -> Column:
    """Sorting hashed windows as plain numbers finds the suspects cheaply. Only those are then compared as text."""

    def window(place: Column) -> list[Column]:
        return [words[place], words[place + 1], words[place + 2]]

    def with_equal_neighbour(items: Column, key) -> Column:
        def among(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda item, i: (key(item) == key(F.get(ordered, i + 1)))
                | (key(item) == key(F.get(ordered, i - 1))),
            )

        return bind(F.sort_array(items), among)

    def spelled(place: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(place)).alias("text"), place.alias("place")
        )

    places = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(
        places,
        lambda place: F.shiftleft(F.xxhash64(*window(place)), 32).bitwiseOR(place),
    )
    suspects = with_equal_neighbour(hashed, lambda packed: F.shiftright(packed, 32))
    windows = F.transform(
        suspects, lambda packed: spelled(packed.bitwiseAND(0xFFFFFFFF).cast("int"))
    )
    repeated = with_equal_neighbour(windows, lambda found: found["text"])
    covered = F.flatten(
        F.transform(
            repeated,
            lambda found: F.array(*(found["place"] + step for step in range(3))),
        )
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _class_counts(text: Column) -> Column:
    """Most characters are plain letters and spaces. They are stripped first, so the other classes search little."""

    def count(unlettered: Column, rest: Column) -> Column:
        common = F.array(
            F.length(text) - F.length(unlettered), F.length(unlettered) - F.length(rest)
        )
        rare = F.array(
            *(
                F.length(rest) - F.length(F.regexp_replace(rest, f"{one}+", ""))
                for one in RARE_CLASSES
            )
        )
        return bind(
            rare,
            lambda counts: F.concat(
                common, counts, F.array(F.length(rest) - array_sum(counts, "int"))
            ),
        )

    return bind(
        F.regexp_replace(text, f"[a-z]+|{_PLAIN_LETTER}+", ""),
        lambda unlettered: bind(
            F.regexp_replace(unlettered, r"\s+", ""),
            lambda rest: count(unlettered, rest),
        ),
    )


def _best_fit(
    text: Column,
    words: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Column:
    """The fit with the least `strain`: the larger of the two distances, each as a multiple of its limit."""
    vocabulary = sorted({word for reference in references for word in reference.words})
    n_words = F.size(words)

    def shares_by_word(common: Column) -> Column:
        def entry(word: Column) -> Column:
            return F.struct(
                word, (F.size(common) - F.size(F.array_remove(common, word))) / n_words
            )

        return F.map_from_entries(F.transform(F.array_distinct(common), entry))

    def with_rest(shares: Column) -> Column:
        return bind(
            shares,
            lambda some: F.array_append(
                some, F.greatest(1 - array_sum(some, "double"), F.lit(0.0))
            ),
        )

    def strain(distance: Column, limit: float, bins: Column, items: Column) -> Column:
        noise = (bins - 1) / (8 * math.log(2) * items)
        judged = distance / F.sqrt(limit**2 + rules.noise_allowance * noise)
        return F.when(items >= max(rules.min_histogram_items, 1), judged).otherwise(0.0)

    def fit(own: Column, reference: Column) -> Column:
        def rate(distances: Column) -> Column:
            worst = F.greatest(
                strain(
                    distances[0],
                    rules.max_class_distance,
                    F.size(own["classes"]),
                    own["length"],
                ),
                strain(
                    distances[1],
                    rules.max_word_distance,
                    F.size(reference["words"]) + 1,
                    n_words,
                ),
            )
            return F.struct(
                worst.alias("strain"),
                distances[1].alias("word_distance"),
                distances[0].alias("class_distance"),
                reference["lang"].alias("nearest_lang"),
            )

        class_shares = F.transform(
            own["classes"], lambda count: count / F.greatest(own["length"], F.lit(1))
        )
        word_shares = F.transform(
            reference["words"], lambda word: F.coalesce(own["words"][word], F.lit(0.0))
        )
        by_class = jensen_shannon(class_shares, reference["class_shares"])
        by_word = jensen_shannon(
            with_rest(word_shares), with_rest(reference["word_shares"])
        )
        return bind(F.array(by_class, by_word), rate)

    histograms = F.struct(
        F.length(text).alias("length"),
        _class_counts(text).alias("classes"),
        bind(F.filter(words, lambda word: word.isin(vocabulary)), shares_by_word).alias(
            "words"
        ),
    )
    known = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])),
        f"array<{_REFERENCE_TYPE}>",
    )
    return bind(
        histograms,
        lambda own: F.array_min(
            F.transform(known, lambda reference: fit(own, reference))
        ),
    )
