"""Leaked credentials in texts, told from harmless look-alikes by a random forest.

Long runs of letters and digits are candidates, and so is whatever is assigned to
a name such as "password".  Many are checksums, commit names, card and order numbers,
identifiers or plain words, so a forest trained on labelled findings judges each by
its length, its changes between kinds of characters, how much of it dictionary
words cover, the path it was found in and the words beside it.  Candidates,
features and the forest are column expressions and Spark ML: texts stay in the
JVM.  A model is made of its training findings alone, so what is found in a text
doesn't depend on the texts beside it.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.personal_data import parts_of, spans_of, stretch
from carteira.session import stage

#: A vocabulary of lower-cased English whose whole words end in this mark, most frequent first.
WORDS_FILE, WORD_END = "word_bpe_49k.json", "</w>"

#: Words beside a credential, beside a checksum or identifier, and in paths of examples.
SECRET_WORDS = "key|token|secret|pass(?:w|phrase|(?=[\"' ]{0,3}[:=]))|pwd|auth(?!ors?\\b)|credential|bearer|private"
HARMLESS_WORDS = "sha|md5|checksum|digest|hash|commit|revision|etag|uuid|guid|build|integrity|serial"
SAMPLE_PATHS = "test|example|sample|mock|fixture|doc|demo|tutorial"

#: A place after a name like those of credentials and a sign that assigns: API_KEY=, "password": ", Authorization: Bearer
ASSIGNED = (
    r"(?<=[:=>\s\"'])(?<=(?:[:=>]|(?i:bearer|basic))\s{0,3}[\"']?)"
    rf"(?<=(?i:{SECRET_WORDS})[\w-]{{0,24}}[\"']?\s{{0,3}}(?:=>|:=|:|={{1,3}})\s{{0,3}}[\"']?(?:(?i:bearer|basic)\s)?)"
)
#: What is assigned there: all between quotes, or all up to white space, the next parameter or closing punctuation.
VALUE = (
    r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')"
    r"|(?![=:>]|(?i:bearer|basic)\s)(?:(?!&[\w.-]{1,40}=|[,;.)\]}]{1,3}(?:\s|$))[^\s\"'])++)"
)
#: At least 16 characters of a token, with a digit among them.  An equals sign only fills up its end.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?+"
CANDIDATE = f"{ASSIGNED}{VALUE}|{TOKEN}"

NEARBY = 40

FEATURES = ("length", "transitions", "digits", "upper", "distinct", "dictionary", "named_secret", "named_harmless",
            "assigned", "sample_path")


def candidates(docs: DataFrame, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """A row for each candidate with the columns of ``docs`` but its text, and
    ``start``, ``end``, ``value``, ``before``, ``after`` and ``path``.

    Null and empty texts have no candidates.  Columns with these names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    around = lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        stretch(F.col("__parts"), F.greatest(s["start"] - NEARBY, F.lit(0)), F.least(s["start"], F.lit(NEARBY))).alias("before"),
        stretch(F.col("__parts"), s["end"], F.lit(NEARBY)).alias("after"),
    )
    made = ("start", "end", "value", "before", "after", "path")
    own = [c for c in docs.columns if c not in (*made, text_col)]
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    return docs.select(*own, path.alias("path"), spans_of(text, CANDIDATE).alias("__spans"), parts_of(text).alias("__parts")).select(
        *own, "path", F.inline(F.transform("__spans", around))
    )


def dictionary(path: str | None = None, most: int = 4000) -> list[str]:
    """The ``most`` most frequent words of four letters or more in a vocabulary file of the tokenizers library.

    By default that is WORDS_FILE in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORDS_FILE), encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    words = (w.removesuffix(WORD_END) for w in sorted(vocabulary, key=vocabulary.get) if w.endswith(WORD_END))
    return [w for w in words if len(w) >= 4 and w.isascii() and w.isalpha()][:most]


def any_of(words: list[str]) -> str:
    """A pattern for the longest of ``words`` at a place; it looks at each letter once."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def pattern(node: dict) -> str:
        longer = [letter + pattern(after) for letter, after in sorted(node.items()) if letter]
        if not longer:
            return ""
        return (longer[0] if len(longer) == 1 and "" not in node else f"(?:{'|'.join(longer)})") + "?" * ("" in node)

    return pattern(tree)


def features(found: DataFrame, words: str) -> DataFrame:
    """``found`` with a struct ``__features`` of numbers, in the order of FEATURES; ``words`` is the dictionary's pattern."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.length(F.regexp_replace(value, f"[^{pattern}]", "")) / size
    beside = F.lower(F.concat_ws(" ", "before", "after"))
    numbers: dict[str, Column] = {
        "length": size,
        "transitions": F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / size,
        "digits": share("0-9"),
        "upper": share("A-Z"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), words, "")) / size,
        "named_secret": beside.rlike(SECRET_WORDS),
        "named_harmless": beside.rlike(HARMLESS_WORDS),
        "assigned": F.col("before").rlike("[:=]>?\\s*(?i:bearer |basic )?[\"']?$"),
        "sample_path": F.lower("path").rlike(SAMPLE_PATHS),
    }
    return found.withColumn("__features", F.struct([numbers[n].cast("double").alias(f"__{n}") for n in FEATURES]))


@dataclass(frozen=True)
class SecretModel:
    """A fitted forest and the dictionary that its features were made with."""

    forest: PipelineModel
    words: str


def train(
    findings: DataFrame, label_col: str = "is_secret", max_rows: int = 20_000, trees: int = 20, words: list[str] | None = None
) -> SecretModel:
    """A forest fitted on labelled findings: columns as ``candidates`` gives them, and a label 0 or 1.

    At most ``max_rows`` findings are used, drawn by a hash.  Rows with a null
    value or label are left out; there must be some of either label.  ``words`` is the
    dictionary, by default :func:`dictionary`.
    """
    pattern = any_of(words or dictionary())
    parts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("path", "before", "after")]
    usable = findings.filter(F.col("value").isNotNull() & F.col(label_col).isNotNull())
    usable = usable.select("value", *parts, F.col(label_col).cast("double").alias("__label"))
    sample = usable.orderBy(F.xxhash64("value", "before"), "value", "before", "after", "path").limit(max_rows)
    # fitting reads its rows many times, so the findings are drawn once
    rows = stage(features(sample, pattern).select("__features.*", "__label"), "findings")
    assembler = VectorAssembler(inputCols=[f"__{n}" for n in FEATURES], outputCol="__vector")
    forest = RandomForestClassifier(
        featuresCol="__vector", labelCol="__label", rawPredictionCol="__raw", probabilityCol="__probability",
        predictionCol="__prediction", numTrees=trees, maxDepth=6, seed=7,
    )
    return SecretModel(PipelineModel([assembler, forest.fit(assembler.transform(rows))]), pattern)


def find_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text", path_col: str | None = None, least: float = 0.5
) -> DataFrame:
    """Candidates that the model takes for credentials, with their ``score`` from ``least`` to 1.

    A credential that occurs twice is found twice, and so are repeated rows.  Null and
    empty texts have none, and an empty table gives no rows.  A column ``score`` is replaced.
    """
    found = candidates(docs, text_col, path_col)
    flat = features(found, model.words).select(*found.columns, "__features.*")
    scored = model.forest.transform(flat).withColumn("score", vector_to_array("__probability")[1])
    return scored.filter(F.col("score") >= least).select(*dict.fromkeys([*found.columns, "score"]))
