"""Secret scanning: candidate strings, and a random forest that removes false positives.

A candidate is a run of 16 or more characters as keys and tokens have them,
with a digit in it or in a known key format, or any value that is assigned to
a name such as ``password``. Each is described by its length, the transitions between
kinds of characters, the share of it that a dictionary knows, the path of its
document and the words beside it. The forest learns from labelled findings
which of them are secrets.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuflow.session import materialize

KEY_CHARACTERS = r"[A-Za-z0-9_+/.\-]"
CANDIDATE = rf"(?<!{KEY_CHARACTERS}){KEY_CHARACTERS}{{16,}}={{0,2}}"
#: Published formats of access keys, which show what they are without a name beside them.
KNOWN_FORMATS = r"\b(A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9\-]{10,}|AIza[A-Za-z0-9_\-]{35})\b"
HAS_CANDIDATE = rf"(?<!{KEY_CHARACTERS})(?={KEY_CHARACTERS}{{16}})[A-Za-z_+/.\-]*[0-9]|{KNOWN_FORMATS}"
#: Secretaries, authors and authorities are no secrets; authorizations are.
SECRET_NAMES = r"(?i)(token|secret(?!ar)|passw|pwd|credential|api.?key|access.?key|private.?key|auth(?!or(?!i[sz])))"
#: From a secret's name to its value, and the value: in quotes, or up to the next white space without closing marks.
_TO_VALUE = rf"{SECRET_NAMES}[\w.\-]*+[\"'\])]*+\s*+[=:]+>?"
_QUOTED = r"\s*+(?:\"[^\"\n](?:[^\n]*?[^\\\n])??(?=\")|'[^'\n](?:[^\n]*?[^\\\n])??(?='))"
_PLAIN = r"[ \t]*+(?![\"'])\S*[^\s,;)\]}\"']"
NAMED_VALUE = rf"{_TO_VALUE}(?:{_QUOTED}|{_PLAIN})"
BEFORE_VALUE = rf"^{_TO_VALUE}\s*+[\"']?"
#: Values that stand for another one or for none.
PLACEHOLDERS = r"^(?i:none|null|nil|true|false|undefined|str|string|bytes)$|^[$%]?[{<(].*[})>]$|\w\("
#: Where a word of an identifier begins or ends: ``test`` is a word of ``test_key`` and ``testKey``, not of ``latest``.
_START, _END = r"((?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))", r"((?![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
EXAMPLE_NAMES = rf"{_START}(?i:tests?|examples?|samples?|dummy|mocks?|fixtures?|docs?){_END}"
#: The name that a value is assigned to, at the end of what stands before the value.
OWN_NAME = r"([^\s=:]+)\s*[=:]+>?\s*[\"']?$"
FEATURES = ["length", "transitions", "digit_share", "capital_share", "dictionary_share", "path_depth", "example_path", "secret_name", "example_name", "assigned", "quoted"]


def _long_values() -> Column:
    """The candidates of ``words`` that their own form shows."""
    # Two empty words in front and one behind give every word its neighbours.
    n = F.size("words")
    padded = F.concat(F.array(F.lit(""), F.lit("")), "words", F.array(F.lit("")))
    beside = F.arrays_zip(
        padded.alias("second"), F.slice(padded, 2, n + 2).alias("first"), F.slice(padded, 3, n + 1).alias("word"), F.slice(padded, 4, n).alias("next")
    )
    numbered = F.transform(beside, lambda w, i: F.struct(i.alias("place"), w["second"].alias("second"), w["first"].alias("first"), w["word"].alias("word"), w["next"].alias("next")))
    values = lambda w: F.filter(F.array_distinct(F.regexp_extract_all(w["word"], F.lit(CANDIDATE), F.lit(0))), _shows_itself)
    around = lambda w, value: F.struct(
        w["place"].alias("place"),
        value.alias("value"),
        F.concat_ws(" ", w["second"], w["first"], F.call_function("substring_index", w["word"], value, F.lit(1))).alias("before"),
        F.concat_ws(" ", F.call_function("substring_index", w["word"], value, F.lit(-1)), w["next"]).alias("after"),
    )
    found = F.filter(numbered, lambda w: w["word"].rlike(HAS_CANDIDATE))
    return F.flatten(F.transform(found, lambda w: F.transform(values(w), lambda value: around(w, value))))


def _shows_itself(value: Column) -> Column:
    return value.rlike(rf"^{KEY_CHARACTERS}{{16,}}={{0,2}}$") & (value.rlike("[0-9]") | value.rlike(KNOWN_FORMATS))


def _named_values() -> Column:
    """The other values in ``text`` that are assigned to a secret's name, from ``hits`` and the ``gaps`` around them."""
    breaks = lambda text: F.regexp_count(text, F.lit(r"\s+"))
    word = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    parts = F.arrays_zip(F.col("gaps").alias("gap"), F.col("hits").alias("hit"), F.slice("gaps", 2, F.size("gaps")).alias("rest"))
    lengths = F.transform(parts, lambda p: breaks(p["gap"]) + F.coalesce(breaks(p["hit"]), F.lit(0)))
    # The number of the word in which each gap begins.
    starts = F.aggregate(lengths, F.array(F.lit(0)), lambda done, length: F.concat(done, F.array(F.element_at(done, -1) + length)))

    def around(p: Column) -> Column:
        head = F.regexp_extract(p["hit"], BEFORE_VALUE, 0)
        value = F.substring(p["hit"], F.length(head) + 1, F.length(p["hit"]))
        place = p["start"] + breaks(p["gap"]) + breaks(head)
        own_word = F.regexp_extract(F.concat(F.element_at(F.split(p["gap"], r"\s+"), -1), head), r"(?<!\S)\S*$", 0)
        return F.struct(
            place.alias("place"),
            value.alias("value"),
            F.concat_ws(" ", word(place - 2), word(place - 1), own_word).alias("before"),
            F.concat_ws(" ", F.regexp_extract(p["rest"], r"^\S*", 0), word(place + breaks(value) + 1)).alias("after"),
        )

    placed = F.zip_with(parts, starts, lambda p, start: F.struct(p["gap"].alias("gap"), p["hit"].alias("hit"), p["rest"].alias("rest"), start.alias("start")))
    return F.filter(F.transform(F.filter(placed, lambda p: p["hit"].isNotNull()), around), lambda found: ~_shows_itself(found["value"]))


def secret_candidates(documents: DataFrame, path: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every candidate of the whole texts: id, ``place`` (number of its first word), value, before, after and path.

    ``before`` holds the two words in front and what stands before the value
    in its own word; ``after`` the rest of the word and the next one. A value
    assigned to a secret's name counts whatever its length and characters; in
    quotes it can have several words.
    """
    text = F.col(text_column)
    texts = documents.where(text.rlike(HAS_CANDIDATE) | text.rlike(NAMED_VALUE)).select(
        F.col(id_column).alias("id"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        F.split(text, r"\s+").alias("words"),
        F.regexp_extract_all(text, F.lit(NAMED_VALUE), F.lit(0)).alias("hits"),
        F.split(text, NAMED_VALUE).alias("gaps"),
    )
    named = F.when(F.size("hits") > 0, _named_values()).otherwise(F.array().cast("array<struct<place:int,value:string,before:string,after:string>>"))
    return texts.select("id", "path", F.explode(F.concat(_long_values(), named)).alias("at")).select("id", "at.place", "at.value", "path", "at.before", "at.after")


def dictionary(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """The distinct words of three letters or more in some reference texts, in lower case."""
    return texts.select(F.explode(F.regexp_extract_all(F.lower(text_column), F.lit(r"[a-z]{3,}"), F.lit(0))).alias("word")).distinct()


def describe(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Add the features that the forest decides on."""
    parts = F.regexp_extract_all(F.lower("value"), F.lit(r"[a-z]{3,}"), F.lit(0))
    known = (
        candidates.select("value").distinct()
        .select("value", F.explode(parts).alias("word"))
        .join(words, "word")
        .groupBy("value").agg(F.sum(F.length("word")).alias("known"))
    )
    length, number = F.length("value"), lambda condition: condition.cast("double")
    runs = F.regexp_count("value", F.lit(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    return candidates.join(known, "value", "left").select(
        *candidates.columns,
        length.cast("double").alias("length"),
        (runs / length).alias("transitions"),
        (F.regexp_count("value", F.lit("[0-9]")) / length).alias("digit_share"),
        (F.regexp_count("value", F.lit("[A-Z]")) / length).alias("capital_share"),
        (F.coalesce("known", F.lit(0)) / length).alias("dictionary_share"),
        F.size(F.split("path", "/")).cast("double").alias("path_depth"),
        number(F.col("path").rlike(EXAMPLE_NAMES)).alias("example_path"),
        number(F.col("before").rlike(SECRET_NAMES)).alias("secret_name"),
        number(F.concat_ws(" ", F.regexp_extract("before", OWN_NAME, 1), "value").rlike(EXAMPLE_NAMES)).alias("example_name"),
        number(F.col("before").rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
        number(F.col("before").rlike(r"[\"']$") & F.col("after").rlike(r"^[\"']")).alias("quoted"),
    )


def conventional_label() -> Column:
    """A label for findings that nobody has reviewed, where convention leaves no doubt; else null.

    True for known key formats and for a value in quotes or of a key's form
    that is assigned to a name such as ``token`` or ``password``; false for
    placeholders, for values that their own name or they themselves call
    examples, and for plain numbers and host names without such a name. Other
    words beside a value do not count.
    """
    value = F.col("value")
    named = (F.col("secret_name") == 1) & (F.col("assigned") == 1)
    plain = value.rlike(r"^[0-9.\-]+$|^([A-Za-z0-9\-]+\.)+[a-z]{2,}\.?$")
    return (
        F.when(value.rlike(KNOWN_FORMATS), True)
        .when((F.col("example_name") == 1) | value.rlike(PLACEHOLDERS) | (plain & ~named), False)
        .when(named & ~plain & ((F.col("quoted") == 1) | _shows_itself(value)), True)
    )


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 0) -> PipelineModel | None:
    """Fit the forest on described findings with a boolean ``is_secret``; null labels are left out.

    Returns None unless there are findings of both kinds.
    """
    labelled = findings.where(F.col("is_secret").isNotNull()).withColumn("label", F.col("is_secret").cast("double"))
    if labelled.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return PipelineModel([assembler, forest.fit(assembler.transform(labelled))])


def scan_secrets(
    documents: DataFrame, path: Column, words: DataFrame, reviewed: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All candidates of the documents with ``score`` (the forest's probability) and ``is_secret``.

    ``reviewed`` holds labelled findings (value, is_secret); candidates without
    a review are labelled by convention for training where that is certain.
    Without labelled findings of both kinds there is no forest, and the
    convention alone decides. Null and empty texts have no candidates; repeated
    rows give repeated findings.
    """
    # Written once, so that the texts are read a single time.
    candidates = materialize(secret_candidates(documents, path, id_column, text_column), "secret_candidates")
    found = materialize(describe(candidates, words), "described_candidates")
    labelled = found.withColumn("is_secret", conventional_label())
    if reviewed is not None:
        known = reviewed.groupBy("value").agg(F.max("is_secret").alias("reviewed"))
        labelled = labelled.join(known, "value", "left").withColumn("is_secret", F.coalesce("reviewed", "is_secret")).drop("reviewed")
    model = train_forest(labelled)
    if model is None:
        scored = labelled.withColumn("score", F.coalesce("is_secret", F.lit(False)).cast("double"))
    else:
        scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select(F.col("id").alias(id_column), "place", "value", "before", "after", "path", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact(documents: DataFrame, findings: DataFrame, id_column: str = "doc_id", text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every confirmed secret in its document's text by ``mark``; other documents stay as they are.

    A secret of fewer than 16 characters, which can be part of ordinary words,
    is replaced only where no letter or digit adjoins it.
    """
    secrets = findings.where("is_secret").groupBy(F.col(id_column).alias("secret_id")).agg(F.collect_set("value").alias("secret_values"))
    # A secret that contains another one goes first.
    longest_first = F.reverse(F.array_sort(F.transform(secrets["secret_values"], lambda v: F.struct(F.length(v).alias("size"), v.alias("value")))))
    literal = lambda value: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    without = lambda text, secret: F.when(secret["size"] < 16, F.regexp_replace(text, literal(secret["value"]), F.lit(mark))).otherwise(
        F.replace(text, secret["value"], F.lit(mark))
    )
    text = documents[text_column]
    cleaned = F.when(secrets["secret_id"].isNull(), text).otherwise(F.aggregate(longest_first, text, without)).alias(text_column)
    joined = documents.join(secrets, documents[id_column] == secrets["secret_id"], "left")
    return joined.select(*[cleaned if c == text_column else documents[c] for c in documents.columns])
