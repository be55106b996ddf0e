"""Find credentials in texts: a pattern proposes candidates, and a random forest removes the false ones.

Everything runs as SQL functions and Spark's own forest, without Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmoframe.llm.joins import number_rows
from atmoframe.workspace import new_folder

#: Sixteen or more characters of keys in a row, with a digit among them or a service's own start.
CANDIDATE = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9]|AKIA|ASIA|gh[opsu]_|xox[abp]-|sk_live_|AIza)[A-Za-z0-9+/_\-]{16,}={0,2}"

#: Whatever is assigned to a password, secret, token or key: all within quotes, or up to white space and closing marks.
ASSIGNED = (r"""(?i)((?:passw(?:or)?d|passphrase|pwd|secret|token|key)[\w\-]{0,20}["'`\])]{0,2}[ \t]*+[=:]+>?[ \t]*+["'`]?)"""
            r"""((?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|(?<=`)[^`\n]+(?=`)"""
            r"""|(?!["'`.,;)\]}]*(?:\s|$))\S+?(?=["'`.,;)\]}]*(?:\s|$)))""")

#: Stands on both sides of a candidate while a text is cut; it is no character, so texts don't hold it.
EDGE = "\uffff"

#: Bytes of findings that may be sent to all tasks; more are joined by a shuffle.
SENT_BYTES = 32 << 20

#: Words that people build identifiers and paths from.
DICTIONARY = ("account address admin api app archive article backup base blog build cache client config content copy data "
              "date default demo dev document download example export feed file final group home html http image index info "
              "input item key label list local log main map master media message model module name network news number "
              "object order output page part path photo post print product profile project public query record release "
              "report request result sample search section server service session setting site source start state status "
              "store stream student summary system table target team temp test text theme thread time title token tool "
              "track type update upload user value version video view web week window work world year").split()

SUSPECT = r"(?i)(passw|pwd|passphrase|secret|token|key|credential|auth|bearer|private)[^\n]{0,12}$"
HARMLESS = r"(?i)(commit|sha-?[0-9]*|md5|checksum|digest|etag|uuid|guid|revision|build|order|invoice|isbn|phone|card|\bid)[^\n]{0,6}$"
HARMLESS_PATH = r"(?i)(^|[/_.\-])(tests?|examples?|samples?|fixtures?|mocks?|docs?)([/_.\-]|$)"


def features(candidate: Column, before: Column, path: Column) -> dict[str, Column]:
    """Length, characters, changes between kinds of characters, dictionary words, neighbouring words and path."""
    n = F.length(candidate)
    left = F.length(F.regexp_replace(F.lower(candidate), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    share = lambda pattern: F.regexp_count(candidate, F.lit(pattern)) / n
    flag = lambda column: F.coalesce(column, F.lit(False)).cast("double")
    return {
        "length": F.least(n, F.lit(200)).cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "marks": share(r"[+/_\-]"), "beyond_hex": share("[g-zG-Z]"),
        "changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
        "different": F.size(F.array_distinct(F.split(candidate, ""))) / F.least(n, F.lit(64)),
        "dictionary": (n - left) / n, "assigned": flag(before.rlike("[=:]\\s*[\"']?$")), "suspect": flag(before.rlike(SUSPECT)),
        "harmless": flag(before.rlike(HARMLESS)), "harmless_path": flag(path.rlike(HARMLESS_PATH)),
        "symbols": share(r"[^A-Za-z0-9+/_\-]"), "password": flag(before.rlike(r"(?i)(passw|pwd|passphrase)[^\n]{0,12}$")),
        "as_code": flag(before.rlike("(=|[\"'`])$")), "plain": flag(candidate.rlike(r"^\p{L}\p{Ll}*([ ,.'\-]+\p{L}\p{Ll}*)*$")),
        "issued": flag(candidate.rlike("^(AKIA|ASIA|gh[opsu]_|xox[abp]-|sk_live_|AIza)")),
    }


def places(candidate: Column) -> Column:
    """A pattern for every place of a candidate; a short one counts only where it is no part of a longer word."""
    quoted = F.concat(F.lit("\\Q"), F.replace(candidate, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.when(F.length(candidate) >= 16, quoted).otherwise(
        F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])")))


def places_of_any(secrets: Column) -> Column:
    """A pattern for every place of some secrets, of which the longest come first, for one may hold another.

    Secrets with the same first character are tried together, so a text with thousands of them is still searched quickly.
    """
    first = lambda secret: F.left(secret, F.lit(1))
    return F.array_join(F.transform(F.array_distinct(F.transform(secrets, first)), lambda start: F.concat(
        F.lit("(?=\\Q"), start, F.lit("\\E)(?:"),
        F.array_join(F.transform(F.filter(secrets, lambda secret: first(secret) == start), places), "|"), F.lit(")"))), "|")


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every place where a text holds a candidate: its start (from 0) and up to 40 characters before it.

    Each text is walked through once for each pattern: edges are put around the matches, and the text is cut at them, so
    every second part is a candidate.  ``row`` tells apart documents that share a doc_id.
    """
    text = F.translate("text", EDGE, " ")
    cut = lambda pattern, marked: F.split(F.regexp_replace(text, F.lit(pattern), F.lit(marked.replace("|", EDGE))), EDGE, -1)
    parts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col(path).cast("string").alias("path"),
        F.posexplode(F.array(cut(CANDIDATE, "|$0|"), cut(ASSIGNED, "$1|$2|"))).alias("pattern", "parts")).where(F.size("parts") > 1)
    ends = parts.withColumn("ends", F.transform("parts", lambda part: F.right(part, F.lit(40))))
    # Forty characters hold at most twenty parts, for each candidate has a name and a sign before it or is long.
    before = lambda i: F.right(F.array_join(F.slice("ends", F.greatest(i - 20, F.lit(1)), F.least(i - 1, F.lit(20))), ""), F.lit(40))
    found = ends.select("row", "doc_id", "path", "pattern", F.posexplode(F.transform(
        F.sequence(F.lit(2), F.size("parts"), F.lit(2)), lambda i: F.struct(
            F.get("parts", i - 1).alias("candidate"), before(i).alias("before"), F.length(F.get("parts", i - 2)).alias("gap")))
    ).alias("place", "x")).select("row", "doc_id", "path", "pattern", "place", "x.*")
    so_far = Window.partitionBy("row", "pattern").orderBy("place")
    start = F.sum(F.col("gap") + F.length("candidate")).over(so_far) - F.length("candidate")
    return found.select("row", "doc_id", "path", "candidate", start.cast("long").alias("start"), "before")


def starter_findings(spark: SparkSession, n: int = 6000) -> DataFrame:
    """Labelled findings to start from, for users who have reviewed none of their own: candidate, before, path, secret.

    All strings are made up from hashes of row numbers.  Half are keys and passwords in the forms that services and
    configuration files use; half are what such a pattern finds besides: checksums, ids, card numbers, names, paths,
    and ordinary words behind a colon.  A quarter come from tests, examples and docs, where keys are dummies.
    """
    rows = spark.range(n).selectExpr(
        "id", "sha2(CAST(id AS STRING), 256) AS h", "id % 18 AS kind", "CAST(id * 7919 % 25 AS INT) AS more",
        f"array('{"','".join(DICTIONARY)}') AS w").selectExpr(
        "*", "translate(base64(unhex(h)), '+/=', 'xYz') AS b", "w[id * 31 % size(w)] AS a", "w[id * 17 % size(w)] AS c",
        "translate(h, 'abcdef', '123456') AS digits", "translate(base64(unhex(h)), '0123456789+/=', 'ghjkmnpqrsxYz') AS letters",
        "array('web', 'src/main', 'config', 'tests/unit', 'blog', 'app', 'www', 'docs/api', 'news', 'shop', 'lib', 'examples')"
        "[CAST(conv(substr(h, 60, 4), 16, 10) AS INT) % 12] AS path")
    made = F.expr("""CASE kind
        WHEN 0 THEN array(concat('AKIA', substr(upper(translate(b, '0189', 'QRST')), 1, 12), substr(digits, 1, 2), 'K', 'Z'), concat(a, ' ', c, ' '))
        WHEN 1 THEN array(substr(h, 1, 16 + more), concat(a, ' password='))
        WHEN 2 THEN array(substr(h, 1, 32 + 8 * (more % 3)), concat(a, if(more % 2 = 0, ' token = "', ' secret: ')))
        WHEN 3 THEN array(substr(b, 1, 18 + more), concat(c, ' api_key="'))
        WHEN 4 THEN array(concat(if(more % 2 = 0, 'ghp_', 'sk_live_'), substr(b, 1, 30)), concat(a, ' '))
        WHEN 5 THEN array(concat('AKIA', substr(upper(translate(b, '0189', 'QRST')), 1, 15), substr(digits, 1, 1)), concat(a, ', '))
        WHEN 6 THEN array(substr(digits, 1, 16 + more % 4), concat(a, ' ', c, ' '))
        WHEN 7 THEN array(concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12)), concat(a, ' id '))
        WHEN 8 THEN array(substr(h, 1, 40), concat(a, ' commit '))
        WHEN 9 THEN array(h, concat(a, if(more % 2 = 0, ' sha256:', ' checksum: ')))
        WHEN 10 THEN array(concat_ws(if(more % 2 = 0, '_', '-'), a, c, a, substr(digits, 1, 4)), concat(c, ' '))
        WHEN 11 THEN array(concat_ws('/', a, c, substr(digits, 1, 4), 'index', a), concat('see ', c, ' '))
        WHEN 12 THEN array(concat(substr(b, 1, 3 + more % 6), substr('!@#$%^&*', 1 + more % 8, 1), substr(b, 12, 1 + more % 5)),
                           concat(a, element_at(array(' password=', ' secret: ', ' token="', ' password: '), 1 + more % 4)))
        WHEN 13 THEN array(substr(letters, 1, 8 + more), concat(a, element_at(array(' key=', ' secret: ', ' token = "', ' password: '), 1 + more % 4)))
        WHEN 14 THEN array(substr(h, 1, 5 + more % 10), concat(a, element_at(array(' pwd=', ' password: ', ' secret="', ' key: '), 1 + more % 4)))
        WHEN 15 THEN array(substr(lower(letters), 1, 5 + more % 9), concat(a, element_at(array(' password=', ' password: ', ' secret="', ' token='), 1 + more % 4)))
        WHEN 16 THEN array(substr(lower(letters), 1, 1 + more % 11), concat(a, element_at(array(' key: ', ' secret: ', ' token: '), 1 + more % 3)))
        ELSE array(if(more % 2 = 0, a, concat_ws('_', a, c)), concat(c, element_at(array(' key=', ' password: ', ' token = "', ' secret: '), 1 + more % 4))) END""")
    return rows.select(made.alias("x"), F.expr(
        "CAST((kind < 6 OR kind BETWEEN 12 AND 15) AND path NOT IN ('tests/unit', 'docs/api', 'examples') AS DOUBLE)").alias("secret"),
        "path", "kind").where("length(x[0]) > 15 OR kind > 11").selectExpr("x[0] AS candidate", "x[1] AS before", "path", "secret")


def _with_features(found: DataFrame) -> DataFrame:
    columns = features(F.col("candidate"), F.col("before"), F.col("path"))
    described = found.select("*", F.struct(*[c.alias(k) for k, c in columns.items()]).alias("_features"))
    # The assembler's inputs get names that no other column has.
    wide = described.select("*", *[F.col(f"_features.{k}").alias(f"_feature_{k}") for k in columns])
    return VectorAssembler(inputCols=[f"_feature_{k}" for k in columns], outputCol="_vector").transform(wide).drop(
        "_features", *[f"_feature_{k}" for k in columns])


def train(findings: DataFrame, trees: int = 30, depth: int = 7, seed: int = 5) -> RandomForestClassificationModel:
    """A forest from labelled findings: candidate, before, path and secret (1 or 0)."""
    forest = RandomForestClassifier(featuresCol="_vector", labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed,
                                    probabilityCol="_chances", predictionCol="_predicted", rawPredictionCol="_votes")
    # A copy lacks the training summary, whose session can't be sent to tasks once it has observed a query.
    return forest.fit(_with_features(findings).select("_vector", "secret")).copy()


def scan(docs: DataFrame, forest: RandomForestClassificationModel, path: str = "source", least: float = 0.5) -> DataFrame:
    """Each different candidate in each document: doc_id, candidate, start, chance to be a secret, and the verdict.

    A candidate that a text repeats has the highest chance of all its places.  Texts that are null or hold none give no rows;
    a null path tells nothing.  Repeated documents are each reported.
    """
    judged = forest.transform(_with_features(find_candidates(docs, path)))
    return judged.groupBy("row", "candidate").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max(vector_to_array("_chances")[1]).alias("chance")
    ).select("doc_id", "candidate", "start", "chance", (F.col("chance") >= least).alias("is_secret"))


def redact(docs: DataFrame, forest: RandomForestClassificationModel, path: str = "source", mark: str = "[secret]") -> DataFrame:
    """The documents with ``mark`` in place of each secret found, and ``n_chars``, if there is one, counted anew.

    Few documents hold secrets, so what was found is sent to the texts unless it is large.
    """
    spark, rows = docs.sparkSession, number_rows(docs)
    folder = new_folder(spark, "secrets")
    texts = rows.select(F.col("row").alias("doc_id"), "doc.text", F.col("doc")[path].alias("path"))
    longest = F.array_sort(F.collect_set("candidate"), lambda a, b: F.length(b) - F.length(a))
    (scan(texts, forest, "path").where("is_secret").groupBy(F.col("doc_id").alias("row")).agg(longest.alias("secrets"))
     .select("row", places_of_any(F.col("secrets")).alias("places")).write.parquet(folder))
    found = spark.read.parquet(folder)
    small = (found.selectExpr("sum(octet_length(places) + 100)").first()[0] or 0) <= SENT_BYTES
    joined = rows.join(F.broadcast(found) if small else found, "row", "left")
    clean = F.regexp_replace("doc.text", F.col("places"), F.lit(re.sub(r"([\\$])", r"\\\1", mark)))
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(clean)
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": text}
    if "n_chars" in docs.columns:
        n = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("places").isNull(), F.col("doc.n_chars")).otherwise(n)
    return joined.select(*[value.alias(c) for c, value in columns.items()])
