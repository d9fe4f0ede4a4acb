"""Secrets in texts: wide candidate search, then a random forest against false alarms.

Any long run of letters, digits and joining signs with a digit in it is a
finding, and so is any value assigned to a name such as ``password`` or given as
the password in a link, whatever its length and characters. Most are addresses, links, paths or identifiers. A forest judges each
by its length, changes between kinds of characters, how much of it common words
cover, path signs and the words before it. It learns from findings that are
certain either way: known key formats and values assigned to a name that says
so, against addresses, links and named checksums. Only DataFrame expressions and
Spark's own forest are used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lares.llm.staging import stage

RUN = "[A-Za-z_+/=@.:~-]*+[0-9][A-Za-z0-9_+/=@.:~-]*+"
LEAST = 16
CONTEXT = 32
MASK = "[SECRET]"

# Findings that the forest is fitted on.
SAMPLE = 20000

KEY_FORMATS = "^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-|^sk_live_|^AIza[0-9A-Za-z_-]{35}$"
SECRET_NAMES = "(password|passwd|pwd|secret|token|api_?key|access_?key|credential|auth)"
NAMED = "(?i)" + SECRET_NAMES + "[a-z_]*[\"']?\\s*[:=]+\\s*[\"']?"
LOGIN = "://[^\\s/:@\"'<>]*:"
GIVEN = f"{NAMED}[^\\s\"'<>]+|{LOGIN}[^\\s/\"'<>]+(?=@)"
BENIGN_NAMES = "(sha1|sha256|md5|commit|checksum|digest|uuid|isbn|doi|revision|etag)"
ASSIGNED = SECRET_NAMES + "[a-z_]*[\"']?\\s*[:=]+\\s*[\"']?$"
# What follows a secret's name in plain sentences and empty settings.
PLAIN = "(?i)^(an?|the|is|are|was|and|or|of|to|in|for|if|it|this|that|you|your|we|must|should|can|may|not|no|none|null|true|false|yes|what|how|why|when|where)$"
ADDRESS = "^[^@=]*@[A-Za-z0-9-]+\\.|://|^www\\.|^[A-Za-z0-9_.-]*/[A-Za-z0-9_.-]+/|\\.(com|org|net|html?|php|jpe?g|png|pdf)\\b"

# Common parts of links, file names and identifiers.
COMMON = (
    "http|https|www|com|org|net|html|index|mail|example|image|images|file|files|user|users|home|page|pages|data|"
    "news|test|static|public|content|article|version|license|apache|github|blog|post|media|docs|download"
)

FEATURES = ["length", "digits", "capitals", "changes", "distinct", "covered", "path", "named", "stated", "plain", "benign"]


def runs_and_named() -> tuple[Column, Column]:
    """Distinct parts of ``text`` that are long and hold a digit, and those that a name or a link marks as secret."""
    long_runs = F.filter(
        F.array_distinct(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))),
        lambda x: (F.length(x) >= LEAST) & x.rlike("[A-Za-z]"),
    )
    return long_runs, F.array_distinct(F.regexp_extract_all("text", F.lit(GIVEN), F.lit(0)))


def findings(docs: DataFrame) -> DataFrame:
    """Distinct findings of each whole text: doc_id, value, its first place (from 1) and the text before it.

    ``run`` is the value with a name joined to it, as in ``password=...``, and
    ``given`` says that the name or a link marks the value as a secret.
    """
    long_runs, given = runs_and_named()
    found = docs.select("doc_id", "text", long_runs.alias("runs"), given.alias("given"))
    found = found.where("size(runs) > 0 or size(given) > 0")

    def place(run: Column, names: str, given: bool) -> Column:
        name = F.regexp_extract(run, names, 0)
        at = F.instr("text", run)
        first = F.greatest(at - CONTEXT, F.lit(1))
        before = F.concat(F.substr("text", first, at - first), name)
        value = F.regexp_replace(F.substr(run, F.length(name) + 1), "[.,;:)]+$" if given else "[.:]+$", "")
        return F.struct(
            run.alias("run"), value.alias("value"), (at + F.length(name)).alias("at"), before.alias("before"),
            F.lit(given).alias("given"),
        )

    runs = F.transform("runs", lambda run: place(run, "^[A-Za-z_.-]+(=|:(?!//))+", False))
    named = F.transform("given", lambda run: place(run, f"^({NAMED}|{LOGIN})", True))
    placed = found.select("doc_id", runs.alias("runs"), F.filter(named, lambda x: x["value"] != "").alias("given"))
    inside = lambda x: F.exists("given", lambda y: x["at"].between(y["at"], y["at"] + F.length(y["value"]) - 1))
    others = F.filter("runs", lambda x: (F.length(x["value"]) >= LEAST) & ~inside(x))
    return placed.select("doc_id", F.explode(F.concat("given", others)).alias("f")).select("doc_id", "f.*")


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's features and ``label``: 1 for certain secrets, 0 for certain false alarms, else null."""
    value, before = F.col("value"), F.lower("before")
    kinds = F.translate(
        value, "bcdefghijklmnopqrstuvwxyzBCDEFGHIJKLMNOPQRSTUVWXYZ123456789", "a" * 25 + "A" * 25 + "0" * 9
    )
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / F.length(value)
    certain = value.rlike(KEY_FORMATS) | before.rlike(ASSIGNED) | F.col("given")
    alarm = (~F.col("given") & F.col("run").rlike(ADDRESS)) | value.rlike(PLAIN) | before.rlike(BENIGN_NAMES + "[\"':= ]*$")
    features = {
        "length": F.length(value),
        "digits": share("[^0-9]"),
        "capitals": share("[^A-Z]"),
        "changes": F.length(F.regexp_replace(kinds, "(.)\\1+", "$1")) / F.length(value),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), COMMON, "")) / F.length(value),
        "path": share("[^/.@:~]"),
        "named": before.rlike(SECRET_NAMES).cast("int"),
        "stated": F.col("given").cast("int"),
        "plain": value.rlike(PLAIN).cast("int"),
        "benign": before.rlike(BENIGN_NAMES).cast("int"),
    }
    return found.withColumns({name: x.cast("double") for name, x in features.items()}).withColumn(
        "label", F.when(alarm, 0.0).when(certain, 1.0)
    )


def judge_findings(found: DataFrame, sample: int = SAMPLE, seed: int = 7) -> DataFrame:
    """Add ``chance`` and ``secret`` to stored findings with features.

    The forest is fitted on at most ``sample`` certain findings. If those are all
    of one kind, there is nothing to learn: certain secrets then count and all
    other findings don't.
    """
    known = found.where("label is not null").orderBy(F.xxhash64("value", "doc_id"), "value", "doc_id").limit(sample)
    kinds = {r["label"] for r in known.select("label").distinct().collect()}
    if kinds != {0.0, 1.0}:
        chance = F.coalesce("label", F.lit(0.0))
        return found.select("*", chance.alias("chance"), (chance > 0.5).alias("secret"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="label", probabilityCol="_chances", predictionCol="_kind",
        rawPredictionCol="_votes", numTrees=20, maxDepth=6, seed=seed,
    ).fit(vectors.transform(known))
    chance = F.get(vector_to_array("_chances"), F.lit(1))
    judged = forest.transform(vectors.transform(found)).withColumn("chance", chance)
    return judged.select(*found.columns, "chance", (F.col("chance") > 0.5).alias("secret"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Every finding of ``docs`` (doc_id, text) with its place, chance and verdict.

    Null and empty texts have no findings. A value that a text repeats is listed
    once; rows that share a doc_id list their findings each.
    """
    return judge_findings(stage(with_features(findings(docs)), "findings"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by MASK; other columns and rows stay as they are.

    Findings return to their texts by a hash of these, so ids may be null or
    repeated. Only texts that hold a candidate are moved for that.
    """
    key = F.xxhash64("text")
    secrets = scan_secrets(docs.select(key.alias("doc_id"), "text")).where("secret").groupBy("doc_id")
    # A short value may also be part of other words, so it is only replaced after its name.
    short = F.length("value") < LEAST
    name = F.when(short, F.regexp_extract("run", f"^({NAMED}|{LOGIN})", 0)).otherwise(F.lit(""))
    part = F.struct(F.concat(name, "value").alias("old"), F.concat(name, F.lit(MASK)).alias("new"))
    values = secrets.agg(F.collect_set(part).alias("_values")).withColumnRenamed("doc_id", "_id")
    masked = F.aggregate(
        F.array_sort("_values", lambda a, b: F.length(b["old"]) - F.length(a["old"])),
        F.col("text"),
        lambda text, part: F.replace(text, part["old"], part["new"]),
    )
    text = F.when(F.col("_values").isNull(), F.col("text")).otherwise(masked)
    runs, given = runs_and_named()
    holds = F.coalesce((F.size(runs) > 0) | (F.size(given) > 0), F.lit(False))
    joined = docs.where(holds).join(values, key == F.col("_id"), "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns)).union(docs.where(~holds))
