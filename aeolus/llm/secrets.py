"""Secret scan: suspicious strings found by pattern, false positives removed by a random forest.

Any run of 16 or more letters, digits and ``+ / _ -`` is a candidate, and so is whatever is
assigned to a name like ``password``, however short and with any signs.  Most are harmless:
long words, identifiers, digests, paths.  The forest judges a candidate by its length, how
often it changes between kinds of character, how much of it common words cover, and the
words and signs next to it.  Everything runs as DataFrame functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.llm.text import bind, read_documents
from aeolus.operators.frames import computed_once, cut_lineage

NEAR = 60  # characters of context on either side
KEY_WORDS = r"(?:secret|token|passw(?:or)?d|pwd|api_?-?key|access_?-?key|private_?-?key|credential|auth|bearer)"
# A value assigned to a key word; the cheap looks backward come first.
ASSIGNED = (r"(?<=[:=\s\"'`])(?<=[:=]\s{0,2}[\"'`]?)(?<=(?i:" + KEY_WORDS + r")[A-Za-z0-9_-]{0,10}[\"'`]?\s{0,2}[:=]\s{0,2}[\"'`]?)"
            r"[^\s\"'`,;<>(){}\[\]:=][^\s\"'`,;<>(){}\[\]]{5,}(?<![.:])")
# A long run that is not itself a name to which something is assigned.
LONG_RUN = (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?!(?<=(?i:" + KEY_WORDS + r")[A-Za-z0-9_-]{0,10})[\"'`]?\s{0,2}[:=])={0,2}")
CANDIDATE = f"{ASSIGNED}|{LONG_RUN}"
HARMLESS_WORDS = r"(?:sha\d*|md5|digest|checksum|commit|revision|hash|etag|uuid|guid|id|example|sample|dummy|placeholder)"
HARMLESS_PATH = r"(?i)(?:^|[/_.-])(?:test|tests|example|examples|sample|fixture|docs?)(?:[/_.-]|$)"
FEATURES = ["length", "transitions", "digits", "capitals", "variety", "dictionary", "key_before", "assigned", "quoted", "harmless_before", "path", "separators", "signs"]


def candidates(docs: DataFrame) -> DataFrame:
    """One row for each occurrence of a candidate: doc_id, source, value, before, after, start, copies.

    ``start`` is the occurrence's 0-based character and ``copies`` how often its value is a
    candidate in the text.  Null and empty texts have none; a repeated row is scanned again.
    """
    parts = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"),
                        F.split("text", CANDIDATE, -1).alias("between")).where(F.size("values") > 0)
    values, between, block = F.col("values"), F.col("between"), 64
    total = lambda sizes: F.aggregate(sizes, F.lit(0), lambda a, n: a + n)
    many = lambda value: F.size(values) - F.size(F.array_remove(values, value))

    def found(sizes: Column, blocks: Column, copies: Column) -> Column:
        """``sizes`` are the characters up to each candidate's end, from the end before; ``blocks`` their sums."""
        return F.transform(values, lambda value, i: F.struct(
            value.alias("value"), F.right(between[i], F.lit(NEAR)).alias("before"), F.left(between[i + 1], F.lit(NEAR)).alias("after"),
            (total(F.slice(blocks, 1, F.floor(i / block).cast("int"))) + total(F.slice(sizes, i - i % block + 1, i % block))
             + F.char_length(between[i])).alias("start"), copies[value].alias("copies")))

    sized = F.transform(values, lambda value, i: F.char_length(between[i]) + F.char_length(value))
    summed = lambda sizes: F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / block).cast("int")),
                                       lambda b: total(F.slice(sizes, b * block + 1, F.lit(block))))
    counted = bind(F.array_distinct(values), lambda x: F.map_from_arrays(x, F.transform(x, many)))
    return parts.select("doc_id", "source", F.inline(bind(sized, lambda sizes: bind(
        summed(sizes), lambda blocks: bind(counted, lambda copies: found(sizes, blocks, copies))))))


def add_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the forest's features; ``dictionary`` holds common words of three letters or more."""
    value, low = F.col("value"), F.lower("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length("value")
    words = "|".join(sorted((w for w in dictionary if w.isalpha()), key=lambda w: (-len(w), w))) or "(?!)"
    changes = "[a-z](?=[^a-z])|[A-Z](?=[^A-Za-z])|[0-9](?=[^0-9])|[+/_-](?=[A-Za-z0-9])"
    flag = lambda test: F.coalesce(test, F.lit(False)).cast("double")
    return found.withColumns({
        "length": F.length("value").cast("double"), "transitions": share(changes), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / F.length("value"),
        "dictionary": 1 - F.length(F.regexp_replace(low, words, "")) / F.length("value"), "separators": share("[+/_-]"), "signs": share("[^A-Za-z0-9+/_-]"),
        "key_before": flag(F.col("before").rlike(r"(?i)" + KEY_WORDS + r"[^\s:=]{0,10}\s*[\"']?\s*(?:[:=]|=>)?\s*[\"'`]?$")),
        "assigned": flag(F.col("before").rlike(r"[:=]\s*[\"'`]?$")), "quoted": flag(F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")),
        "harmless_before": flag(F.col("before").rlike(r"(?i)\b" + HARMLESS_WORDS + r"\b\W*\w*\W*$")), "path": flag(F.col("source").rlike(HARMLESS_PATH))})


def common_words(docs: DataFrame, most: int = 300) -> list[str]:
    """The ``most`` frequent words of 3 to 8 plain letters over all documents, for dictionary coverage."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,8}\b"), F.lit(0))).alias("word"))
    return [r.word for r in words.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect()]


def _sampled(docs: DataFrame, sample: int) -> DataFrame:
    """The ``sample`` documents with the smallest hashed doc_id."""
    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")


def labelled_findings(docs: DataFrame, sample: int = 2000) -> DataFrame:
    """Findings with a known label (1: secret), for training where no reviewed ones exist.

    Made-up values of known kinds are set into the texts of a sample of documents, so their
    surroundings, anywhere in the text, are real: keys and tokens in their usual notations, and digests, identifiers,
    paths, placeholders, numbers and joined words that look alike.  The candidates that the
    documents already hold are left out.
    """
    seed = F.sha2(F.concat_ws(":", "doc_id", "kind"), 256)
    mixed = F.translate(F.base64(F.unhex(seed)), "+/=", "aB7")
    cut = lambda text, n: F.substring(text, 1, n)
    word = lambda i: F.element_at(F.split("text", r"\P{Alpha}+"), F.lit(i))
    kinds = [
        (1, 'token = "', cut(seed, 40), '"'), (1, "api_key: ", cut(seed, 32), ""), (1, "password=", cut(mixed, 20), ""),
        (1, "AWS_SECRET_ACCESS_KEY=", cut(mixed, 40), ""), (1, "key ", F.concat(F.lit("AKIA"), F.upper(cut(seed, 16))), ""),
        (1, "", F.concat(F.lit("ghp_"), cut(mixed, 36)), ""), (1, "Authorization: Bearer ", mixed, ""), (1, "secret '", cut(mixed, 24), "'"),
        (0, "commit ", cut(seed, 40), ""), (0, "sha256:", seed, ""), (0, 'md5 = "', cut(seed, 32), '"'),
        (0, "id ", F.regexp_replace(cut(seed, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), ""),
        (0, "", F.concat(cut(F.translate(seed, "abcdef", "123456"), 16)), ""), (0, "in /", F.concat_ws("/", F.lit("usr"), word(2), word(3), F.lit("share"), word(4)), ""),
        (0, 'token = "', F.lit("your-token-goes-here"), '"'), (0, "password: ", F.lit("xxxxxxxxxxxxxxxxxxxx"), ""),
        (1, 'password = "', F.concat(F.initcap(word(3)), F.translate(cut(seed, 4), "abcdef", "123456"), F.lit("!"), cut(mixed, 1)), '"'),
        (1, "pwd: ", cut(mixed, 10), ""), (1, "db_password=", F.concat(cut(mixed, 5), F.lit("#"), F.substring(mixed, 9, 3), F.lit("$")), ""),
        (0, "password: ", word(3), ""), (0, "token = ", F.concat_ws(".", word(2), word(4)), ""), (0, 'secret: "', F.concat_ws("_", word(3), word(5)), '"'),
        (0, "", F.concat(word(2), word(3), word(4), word(5), word(6)), ""), (0, "see ", F.concat_ws("-", word(3), word(4), word(5), F.lit("page"), F.lit("2021")), ""),
    ]
    planted = F.array(*[F.struct(F.lit(i).alias("kind"), F.lit(label).alias("label"), F.lit(start).alias("start"), F.lit(end).alias("end"))
                        for i, (label, start, _, end) in enumerate(kinds)])
    rows = (_sampled(docs, sample).where(F.char_length("text") >= 2 * NEAR).select("doc_id", "source", "text")
            .withColumn("pick", F.element_at(planted, F.pmod(F.xxhash64("doc_id"), F.lit(len(kinds))).cast("int") + 1)).select("*", "pick.*"))
    value = F.coalesce(*[F.when(F.col("kind") == i, made) for i, (_, _, made, _) in enumerate(kinds)])
    rows = computed_once(rows.withColumn("made", value))
    place = F.pmod(F.xxhash64("doc_id", "kind"), F.char_length("text") - 2 * NEAR + 1).cast("int") + 1
    text = F.concat(F.substring(F.col("text"), place, F.lit(NEAR)), F.lit(" "), F.col("start"), F.col("made"), F.col("end"), F.lit(" "),
                    F.substring(F.col("text"), place + NEAR, F.lit(NEAR)))
    found = candidates(rows.select(F.struct("doc_id", "label", "made").alias("doc_id"), "source", text.alias("text")))
    return found.where(F.contains(F.col("doc_id.made"), F.col("value"))).withColumn("label", F.col("doc_id.label").cast("double"))


def _text_key() -> Column:
    """Tells apart rows of different text, whatever their doc_id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


class SecretScanner:
    """A trained forest with the dictionary its features use."""

    def __init__(self, model: PipelineModel | None, dictionary: list[str]):
        self.model, self.dictionary = model, dictionary

    @classmethod
    def train(cls, findings: DataFrame, dictionary: list[str], trees: int = 30, depth: int = 8, seed: int = 7) -> SecretScanner:
        """Fit on ``findings``: the columns of ``candidates`` and a label.

        Without findings of both labels nothing can be learnt, and the scanner finds nothing.
        """
        if findings.select("label").distinct().count() < 2:
            return cls(None, dictionary)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt")
        stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]
        return cls(Pipeline(stages=stages).fit(add_features(findings, dictionary)), dictionary)

    def find(self, docs: DataFrame, least: float = 0.5) -> DataFrame:
        """All occurrences of the values that are secrets with a probability of at least ``least``.

        A value is as likely a secret as the most suspicious of its occurrences in the text.
        Rows that share a doc_id, or have none, are judged each by its own text.
        """
        return self._find(docs, least).withColumn("doc_id", F.col("doc_id.doc_id"))

    def _find(self, docs: DataFrame, least: float = 0.5) -> DataFrame:
        """``find`` with the key of each row's text as ``doc_id``."""
        found = candidates(docs.select(_text_key().alias("doc_id"), "source", "text"))
        scored = (found.where("false").withColumn("probability", F.lit(0.0)) if self.model is None else
                  self.model.transform(add_features(found, self.dictionary)).withColumn("probability", vector_to_array("probability")[1]))
        return scored.select(
            "doc_id", "start", F.length("value").alias("length"), "copies", "value",
            F.max("probability").over(Window.partitionBy("doc_id", "value")).alias("probability")).where(F.col("probability") >= least)

    def mask(self, docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
        """``docs`` with every secret replaced by ``mark``; all else is unchanged."""
        secrets = self._find(docs).groupBy(F.col("doc_id").alias("_doc")).agg(F.array_sort(F.collect_set("value")).alias("_secrets"))
        joined = docs.join(secrets, _text_key().eqNullSafe(F.col("_doc")), "left")
        longest_first = F.reverse(F.array_sort(F.transform("_secrets", lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))))
        masked = F.aggregate(longest_first, F.col("text"), lambda text, s: F.replace(text, s["s"], F.lit(mark)))
        return joined.withColumn("text", F.when(F.col("_secrets").isNotNull(), masked).otherwise(F.col("text"))).select(docs.columns)


def scanner_for(docs: DataFrame, sample: int = 2000) -> SecretScanner:
    """A scanner trained on labelled findings set into a sample of ``docs``."""
    return SecretScanner.train(cut_lineage(labelled_findings(docs, sample)), common_words(docs))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: where each occurrence starts, its length and how often it occurs."""
    docs = read_documents(spark, tables_dir)
    return scanner_for(docs).find(docs)
