"""Rule-based quality filter: repetition limits and distance from a language's usual text.

Two histograms describe a document: how its characters divide into classes
(lower case, capitals, digits, symbols, sentence marks, other letters) and how
often it uses the short words its language uses most.  Each is compared with the
same histogram of the language, taken over all its documents, by Jensen-Shannon
distance (base 2, so between 0 and 1).  Text in capitals, tables, or words with
symbols attached lies far from every language's reference; ordinary prose does
not.  Everything runs as DataFrame functions, one document at a time, so nothing
but the small references is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.llm.text import WORD, bind, join_small, read_documents
from aeolus.operators.frames import computed_once, cut_lineage

CLASSES = {"upper": r"\p{Lu}", "digit": "[0-9]", "symbol": "[#*$%&|<>]", "mark": r"[.,;:!?'\x22()-]", "letter": r"\p{Ll}"}
SHORT_WORD = 4  # longest word, in characters, that can be a common word


def repeated_window_words(words: Column) -> Column:
    """Words covered by a three-word window that occurs at least twice in ``words``.

    Window hashes are sorted with their positions packed into the low bits, so
    equal windows become neighbours and the cost is n log n however repetitive the
    text is; neighbours are confirmed on the full 64-bit hashes.
    """
    def covered(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))

        def scan(ordered: Column, mask: Column) -> Column:
            at = lambda x: x.bitwiseAND(mask).cast("int")
            # Sorted neighbours with equal high bits differ only within the position bits.
            later = F.filter(F.sequence(F.lit(1), F.size(ordered) - 1), lambda j: (
                ordered[j].bitwiseXOR(ordered[j - 1]).between(0, mask)))
            pairs = F.filter(
                F.transform(later, lambda j: F.struct(at(ordered[j - 1]).alias("a"), at(ordered[j]).alias("b"))),
                lambda x: hashes[x["a"]] == hashes[x["b"]])
            starts = F.sort_array(F.array_union(F.transform(pairs, lambda x: x["a"]), F.transform(pairs, lambda x: x["b"])))
            return F.aggregate(
                starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(seen["end"], at)).alias("n"), (at + 3).alias("end")),
                lambda seen: seen["n"])

        return bind(bits, lambda b: bind(
            F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, b).bitwiseOR(i.cast("long")))),
            lambda ordered: bind(F.call_function("shiftleft", F.lit(1).cast("long"), b) - 1, lambda mask: scan(ordered, mask))))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    # Most short texts repeat no window; those skip the sort.
    return F.when(F.size(words) < 3, 0).otherwise(bind(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Per document: base counts, character-class counts and its short words. Null text has no words."""
    text = F.coalesce("text", F.lit(""))
    seen = computed_once(docs.select(
        "doc_id", F.col("lang"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        (F.char_length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("rest"),  # all but the commonest class; a small part of prose
        repeated_lines(text).alias("n_dup_lines")))
    counts = [F.regexp_count("rest", F.lit(pattern)).cast("double") for pattern in CLASSES.values()]
    return computed_once(seen.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), "word_chars",
        F.regexp_count("rest", F.lit(CLASSES["symbol"])).cast("long").alias("n_symbols"), "n_dup_lines",
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.array((F.col("word_chars") - F.char_length("rest")).cast("double"), *counts).alias("classes"),
        F.filter("words", lambda w: F.char_length(w) <= SHORT_WORD).alias("short_words")))


def fails_base(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or over half of the words lie in repeated three-word windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def language_references(measured: DataFrame, common_words: int = 30) -> DataFrame:
    """Reference histograms of each language, over all documents that pass the base rules.

    ``class_reference`` holds each class's median share, which unusual documents do not
    move; ``common`` holds (word, share of all words).
    """
    usable = measured.where(~fails_base(F.col("n_words"), F.col("n_repeat_words")) & F.col("lang").isNotNull())
    totals = usable.groupBy("lang").agg(
        F.sum("n_words").alias("total"),
        F.array(*[F.percentile_approx(F.col("classes")[i] / F.col("word_chars"), 0.5, 1000)
                  for i in range(len(CLASSES) + 1)]).alias("class_reference"))
    words = usable.select("lang", F.explode("short_words").alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = (words.withColumn("place", F.row_number().over(first)).where(F.col("place") <= common_words)
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top")))
    return totals.join(common, "lang", "left").select(
        "lang", "class_reference",
        F.transform(F.coalesce("top", F.array().cast("array<struct<place:int,word:string,n:bigint>>")),
                    lambda x: F.struct(x["word"].alias("word"), (x["n"] / F.col("total")).alias("share"))).alias("common"))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two count arrays of equal length, each scaled to sum 1."""
    total = lambda x: F.greatest(F.aggregate(x, F.lit(0.0), lambda a, v: a + v), F.lit(1e-12))
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)

    def divergence(a: Column, b: Column) -> Column:
        terms = F.zip_with(p, q, lambda x, y: bind(
            F.struct((x / a).alias("x"), (y / b).alias("y")),
            lambda s: (part(s["x"], (s["x"] + s["y"]) / 2) + part(s["y"], (s["x"] + s["y"]) / 2)) / 2))
        return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)

    return F.sqrt(F.greatest(bind(total(p), lambda a: bind(total(q), lambda b: divergence(a, b))), F.lit(0.0)))


def common_word_distance(short: Column, n_words: Column, common: Column) -> Column:
    """Distance of a text's use of the ``common`` words of a language from their shares in that language."""
    counts = F.transform(common, lambda c: (F.size(short) - F.size(F.array_remove(short, c["word"]))).cast("double"))
    with_rest = lambda x, whole: F.concat(x, F.array(F.greatest(whole - F.aggregate(x, F.lit(0.0), lambda a, v: a + v), F.lit(0.0))))
    return jensen_shannon(bind(counts, lambda x: with_rest(x, n_words.cast("double"))),
                          bind(F.transform(common, lambda c: c["share"]), lambda x: with_rest(x, F.lit(1.0))))


def word_limits(scored: DataFrame, references: DataFrame, otherwise: float) -> DataFrame:
    """(word_lang, word_limit): the largest accepted common-word distance of each language.

    It lies just below the distance of a text without any common word.  Where the language's
    own documents usually lie that far too, common words tell nothing and ``otherwise`` holds.
    """
    without = references.select("lang", common_word_distance(F.array().cast("array<string>"), F.lit(1), F.col("common")).alias("without"))
    own = (scored.where(F.col("lang").isNotNull() & ~F.col("base_failed")).groupBy("lang")
           .agg(F.percentile_approx("word_distance", [0.1, 0.5], 1000).alias("q")))
    usual = F.col("q")[1] + 2 * (F.col("q")[1] - F.col("q")[0])
    return without.join(own, "lang").select(F.col("lang").alias("word_lang"), F.when(
        usual < 0.95 * F.col("without"), 0.95 * F.col("without")).otherwise(otherwise).alias("word_limit"))


def judge(docs: DataFrame, max_class_distance: float = 0.2, max_word_distance: float = 0.45,
          min_chars: int = 200, min_words: int = 50) -> DataFrame:
    """One row per document with its counts, both distances and the verdict.

    A distance is only judged on a document of at least ``min_chars`` word characters
    or ``min_words`` words, because short texts vary by chance.  A document whose
    language is null or has no reference is judged by the base rules and by the
    references its characters and its common words are nearest to.  ``max_word_distance``
    holds for languages that common words do not tell apart (see ``word_limits``).
    Null and empty texts have no words and fail.
    """
    measured = cut_lineage(measure(docs))
    references = cut_lineage(language_references(measured))
    joined = (join_small(measured, references, "lang", "left")
              .withColumn("all_references", references.agg(F.collect_list(F.struct("lang", "class_reference", "common"))).scalar()))
    nearest = F.array_min(F.transform("all_references", lambda r: jensen_shannon(F.col("classes"), r["class_reference"])))
    to_words = lambda common, lang: F.struct(
        common_word_distance(F.col("short_words"), F.col("n_words"), common).alias("distance"), lang.alias("lang"))
    word = F.when(F.col("n_words") >= min_words, F.when(F.col("common").isNotNull(), to_words(F.col("common"), F.col("lang")))
                  .otherwise(F.array_min(F.transform("all_references", lambda r: to_words(r["common"], r["lang"])))))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = cut_lineage(computed_once(joined.select(
        *counts, "lang", fails_base(F.col("n_words"), F.col("n_repeat_words")).alias("base_failed"),
        F.coalesce(F.when(F.col("word_chars") >= min_chars, F.coalesce(
            jensen_shannon(F.col("classes"), F.col("class_reference")), nearest)), F.lit(0.0)).alias("class_distance"),
        word.alias("word"))).select("*", F.coalesce("word.distance", F.lit(0.0)).alias("word_distance"), F.col("word.lang").alias("word_lang")).drop("word"))
    return join_small(scored, word_limits(scored, references, max_word_distance), "word_lang", "left").select(
        *counts, "base_failed",
        (~F.col("base_failed") & (F.col("class_distance") <= max_class_distance)
         & (F.col("word_distance") <= F.coalesce("word_limit", F.lit(max_word_distance)))).alias("kept"),
        "class_distance", "word_distance")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return judge(read_documents(spark, tables_dir))
