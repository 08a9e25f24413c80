"""Quality rules that compare a document's make-up with that of its language.

Two histograms describe a document: its characters by class and its words by
the language whose common words they are.  The reference of each language is
the mean histogram over the corpus's own documents of that language.  A
document whose Jensen-Shannon distance to the nearest reference is large is
not prose of any known language: tables, shouted text, markup.  Short documents
have too few words for a histogram and fail by length.

All of it is column expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that parts words, for regular expressions and for trim().
SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\f\r"

#: Common words of each language, lower case.  A word counts for the first
#: language that lists it.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "be", "with", "as", "by", "this", "are", "from", "at"],
    "de": ["der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "des", "im", "für", "auf", "ein", "eine", "nicht", "sich", "dem", "auch", "es"],
    "fr": ["le", "la", "les", "et", "des", "en", "un", "une", "du", "est", "pour", "que", "dans", "sur", "au", "par", "qui", "pas", "ce", "plus"],
    "es": ["de", "el", "los", "las", "y", "por", "con", "una", "para", "del", "se", "su", "al", "lo", "como", "más", "o", "pero", "sus", "no"],
}

#: Characters by class, as what is left when all others are taken out.  a-z
#: are one more class, and so is the rest of a text's word characters.
CHARACTER_CLASSES = {"capital": "A-Z", "digit": "0-9", "symbol": "#*$%&|<>", "beyond_ascii": "\\x{80}-\\x{10FFFF}"}

LEAST_WORDS = 50
REPEAT_PERCENT = 50
MOST_DISTANCE = 0.25


def word_list(text: Column) -> Column:
    """The words of a text; an array of one empty string if it has none."""
    return F.split(F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES)), SPACE + "+")


def with_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``quality``, a struct of the counts that the
    rules use (see ``judge``)."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    staged = docs.withColumn("_words_", word_list(text)).withColumn("_lines_", lines).withColumn("_rare_", _rare(text))
    staged = staged.withColumn("_n_", F.when(F.element_at("_words_", 1) == "", 0).otherwise(F.size("_words_")))
    # A window of three words becomes one long: its hash, and in the lowest
    # bits, as many as the word count needs, its place.
    staged = staged.withColumn("_bits_", F.length(F.bin("_n_"))).withColumn("_mask_", F.expr("shiftleft(1L, _bits_) - 1"))
    staged = staged.withColumn(
        "_windows_",
        F.expr("sort_array(transform(slice(_words_, 1, greatest(_n_ - 2, 0)), (w, i) -> (xxhash64(w, get(_words_, i + 1), get(_words_, i + 2)) & ~_mask_) | i))"),
    )
    staged = staged.withColumn(
        "_repeats_",
        F.expr(
            """sort_array(transform(filter(transform(_windows_, (x, i) ->
                if(shiftright(x, _bits_) = shiftright(coalesce(get(_windows_, i - 1), ~x), _bits_)
                   or shiftright(x, _bits_) = shiftright(coalesce(get(_windows_, i + 1), ~x), _bits_), x & _mask_, -1L)),
                x -> x >= 0), x -> x))"""
        ),
    )
    repeated = F.expr("aggregate(transform(_repeats_, (x, i) -> least(3L, coalesce(get(_repeats_, i + 1), x + 3) - x)), 0L, (a, b) -> a + b)")
    measures = [
        F.col("_n_").cast("long").alias("n_words"),
        (F.size("_lines_") - F.size(F.array_distinct("_lines_"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
    ]
    return staged.withColumn("quality", F.struct(*measures, *_class_counts("_words_", "_rare_"), *_common_counts("_words_"))).drop("_words_", "_lines_", "_rare_", "_n_", "_bits_", "_mask_", "_windows_", "_repeats_")


def _rare(text: Column) -> Column:
    """A text without white space and a-z: few characters, if it is prose."""
    return F.regexp_replace(text, "[a-z\\x20\\x09-\\x0D]+", "")


def _class_counts(words: str, rare: str) -> list[Column]:
    """The number of word characters, of a-z and of each other class."""
    total = F.length(F.array_join(words, "")).cast("long")
    others = [F.length(F.regexp_replace(rare, f"[^{chars}]+", "")).cast("long").alias(name) for name, chars in CHARACTER_CLASSES.items()]
    return [total.alias("word_chars"), (total - F.length(rare)).alias("small"), *others]


def _common_counts(words: str) -> list[Column]:
    seen: set[str] = set()
    counts = []
    for language, listed in COMMON_WORDS.items():
        own = [w for w in listed if w not in seen]
        seen.update(own)
        counts.append(_count_of(words, own).alias(f"common_{language}"))
    return counts


def _count_of(words: str, listed: list[str]) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(listed))).cast("long")


def _histograms(at: str) -> tuple[list[Column], list[Column]]:
    """Shares of the character classes and of the common words, each with the
    share of the rest."""
    chars = [F.col(f"{at}.{name}") for name in ("small", *CHARACTER_CLASSES)]
    common = [F.col(f"{at}.common_{language}") for language in COMMON_WORDS]
    out = []
    for counts, total in ((chars, F.col(f"{at}.word_chars")), (common, F.col(f"{at}.n_words"))):
        shares = [F.coalesce(c / F.nullif(total, F.lit(0)), F.lit(0.0)) for c in counts]
        out.append([*shares, F.greatest(F.lit(0.0), F.lit(1.0) - sum(shares[1:], shares[0]))])
    return out[0], out[1]


def language_references(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least_words: int = LEAST_WORDS) -> list[tuple[list[float], list[float]]]:
    """The mean histograms of each labelled language over all its documents of
    at least ``least_words`` words: a few numbers a language.  One that
    ``COMMON_WORDS`` doesn't list is known by its characters and by how few of the
    listed words it has."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = docs.where(F.col(lang_column).isNotNull()).select(F.col(lang_column).alias("lang"), word_list(text).alias("words"), _rare(text).alias("rare"))
    counts = F.struct(F.size("words").alias("n_words"), *_class_counts("words", "rare"), *_common_counts("words"))
    chars, common = _histograms("quality")
    means = counted.select("lang", counts.alias("quality")).where(F.col("quality.n_words") >= least_words).groupBy("lang").agg(*[F.avg(share) for share in [*chars, *common]])
    return [([*row[1 : len(chars) + 1]], [*row[len(chars) + 1 :]]) for row in means.orderBy("lang").collect()]


def _divergence(shares: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 to 1."""
    terms = []
    for p, q in zip(shares, reference, strict=True):
        middle = (p + F.lit(q)) / 2
        terms.append(F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0))
        terms.append(F.when(middle > 0, F.lit(q) * F.log2(F.lit(max(q, 1e-300)) / middle)).otherwise(0.0))
    return F.sqrt(F.greatest(F.lit(0.0), sum(terms[1:], terms[0]) / 2))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``doc_id`` and the fields that ``judge`` gives."""
    return judge(docs.select("doc_id", "text", "lang")).select("doc_id", "quality.*")


def judge(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", most_distance: float = MOST_DISTANCE) -> DataFrame:
    """``docs`` with the column ``quality``: the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (too short, or mostly repeated three-word windows),
    ``kept`` and the ``distance`` from the nearest language.

    A null text counts as empty and fails.  If no document with a language
    gives a reference, only the base rules reject.  An earlier column of that
    name is replaced.
    """
    docs = docs.drop("quality")
    references = language_references(docs, text_column, lang_column)
    chars, common = _histograms("quality")
    distances = [(_divergence(chars, a) + _divergence(common, b)) / 2 for a, b in references]
    q = F.col("quality")
    failed = (q["n_words"] < LEAST_WORDS) | (100 * q["n_repeat_words"] > REPEAT_PERCENT * q["n_words"])
    measured = with_measures(docs, text_column).withColumn("_distance_", F.least(*distances) if len(distances) > 1 else [*distances, F.lit(0.0)][0])
    verdict = F.struct(
        q["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"), q["symbol"].alias("n_symbols"), q["n_dup_lines"].alias("n_dup_lines"),
        q["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"), (~failed & (F.col("_distance_") <= most_distance)).alias("kept"), F.col("_distance_").alias("distance"),
    )
    # A filter on a generated column isn't pushed into the expressions behind it.
    return measured.select(*docs.columns, F.explode(F.array(verdict)).alias("quality"))
