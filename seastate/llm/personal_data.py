"""Personal data in texts: exact formats, and candidates judged by boosted trees.

Four formats are always redacted: e-mail and IP addresses, card numbers that
pass the Luhn check, and international phone numbers.  Besides, high-recall
patterns propose overlapping candidates.  Gradient-boosted trees score each
from its form and what touches it; a threshold calibrated on held-out
candidates selects further redactions.  The trees learn from the corpus: a
candidate counts as personal where it holds one of the exact formats, is an
address with its @ written out, or is assigned to a credential word such as
"token =", none of which they see.
"""

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.session import work_dir, write_and_read

_LOCAL = "A-Za-z0-9._%+-"
# Same matches as the plain patterns (in the comments), in linear time and
# without recursion on long runs.  Looking ahead for a digit first passes over
# prose quickly.
EXACT = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++\.[A-Za-z0-9-][A-Za-z0-9.-]*?(?![A-Za-z0-9-]|\.[A-Za-z0-9-])",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+ of 12 to 19 digits
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "address": r"(?:[^\s@(\[]|\((?!at\))|\[(?!at\])){1,64}+ ?(?:@|\(at\)|\[at\]) ?[^\s@]{1,64}",
    "number": r"(?=[0-9])(?<![A-Za-z0-9])[0-9][0-9 ().-]{5,40}(?<=[0-9])(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+",
}
_HAS_DIGIT = lambda text: text.rlike("[0-9]")
# What a text must hold for a pattern to match at all, tested at little cost.
NEEDS = {
    "email": lambda text: text.contains("@"),
    "ip": lambda text: text.rlike(r"[0-9]\.[0-9]"),
    "card": _HAS_DIGIT,
    "phone": lambda text: text.contains("+"),
    "address": lambda text: text.contains("@") | text.contains("(at)") | text.contains("[at]"),
    "number": _HAS_DIGIT,
    "secret": _HAS_DIGIT,
}
CREDENTIAL = r"(?i)(?:token|secret|password|passwd|pwd|api.?key)\W{1,5}$"
SPELLED = r"[A-Za-z0-9] ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]+\.[A-Za-z0-9]"  # an address with its @ written out
CONTEXT = 16  # characters before a candidate that labels look at
PRECISION = 0.98

_SPAN = "array<struct<start: int, end: int, value: string>>"


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern with their places in code points, from
    the first on.

    split gives what lies between the matches, so running lengths of both
    give the places.
    """
    pattern = {**EXACT, **CANDIDATES}[kind]
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("out"))

    def add(s, pair):
        first = s["at"] + F.length(pair["between"])
        end = first + F.length(pair["found"])
        span = F.struct(first.alias("start"), end.alias("end"), pair["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(s["out"], F.array(span)).alias("out"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    spans = F.aggregate(pairs, start, add, lambda s: s["out"])
    return F.when(NEEDS[kind](text) & text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of value pass the Luhn check."""
    digits = F.split(F.reverse(_digits(value)), "(?<=.)(?=.)")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"),
    "card": passes_luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _exact(text: Column, kind: str) -> Column:
    number = F.lit([*EXACT].index(kind))
    found = F.filter(matches(text, kind), lambda s: VALID[kind](s["value"]))
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end")))


def exact_spans(text: Column) -> Column:
    """array<struct<start, kind number, end>> of the exact formats, by start,
    then kind."""
    return F.array_sort(F.concat(*(_exact(text, kind) for kind in EXACT)))


def _proposed(text: Column, kind: str) -> Column:
    number = F.lit(len(EXACT) + [*CANDIDATES].index(kind))

    def proposal(s):
        before = F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
        after = F.substring(text, s["end"] + 1, F.lit(1))
        return F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end"), s["value"].alias("value"), before.alias("before"), after.alias("after"))

    return F.transform(matches(text, kind), proposal)


def candidate_spans(text: Column) -> Column:
    """Proposals of every pattern with the text before and after them."""
    return F.concat(*(_proposed(text, kind) for kind in CANDIDATES))


def form_features(c: DataFrame) -> DataFrame:
    """c with the numbers that the trees see, f0 to f11."""
    value, n = F.col("value"), F.length("value")
    share = lambda kinds: F.length(F.regexp_replace(value, f"[^{kinds}]", "")) / n
    last = F.substring("before", -1, 1)
    features = [
        F.col("kind"), n, share("0-9"), share("a-z"), share("A-Z"), share("0-9A-Fa-f"), share(" "), share(r"().-"),
        F.size(F.array_distinct(F.split(value, "(?<=.)(?=.)"))) / n,
        F.size(F.split(value, "(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])")) / n,
        last.isin("\"", "'", "=", ":").cast("int"),
        F.col("after").isin("\"", "'").cast("int"),
    ]
    return c.select("*", *(F.coalesce(f.cast("double"), F.lit(0.0)).alias(f"f{k}") for k, f in enumerate(features)))


def scored(candidates: DataFrame) -> DataFrame | None:
    """candidates with a score, and whether it reaches the threshold.

    Trees are fitted on one half of all candidates, the threshold is the lowest
    score from which on PRECISION of the other half's candidates are personal.
    None if the first half has only one class.
    """
    part = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(1 << 20))
    names = [f"f{k}" for k in range(12)]
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    fit, held = candidates.where(part % 2 == 0), candidates.where(part % 2 == 1)
    if fit.select("personal").distinct().count() < 2:
        return None
    trees = GBTClassifier(labelCol="personal", maxIter=8, maxDepth=4, seed=1, checkpointInterval=-1)
    model = trees.fit(vectors.transform(fit).select("features", "personal"))
    score = F.round(vector_to_array("probability")[1], 3)
    judge = lambda df: model.transform(vectors.transform(df)).withColumn("score", score)
    bins = judge(held).groupBy("score").agg(F.sum("personal").alias("good"), F.count("*").alias("n")).collect()  # at most 1001
    threshold, good, n = 2.0, 0.0, 0
    for b in sorted(bins, key=lambda b: -b.score):
        good, n = good + b.good, n + b.n
        if good >= PRECISION * n:
            threshold = b.score
    return judge(candidates).where(F.col("score") >= threshold)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: id_col, base and spans, both arrays of
    struct<start, kind, end> in order; ends are exclusive, places count code
    points.  base holds the exact formats alone, spans also what the trees add
    outside of them.

    A null or empty text has no spans; repeated rows each give a row; a corpus
    with too few candidates to learn from gets the exact formats only.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row"), exact_spans(text).alias("base"), candidate_spans(text).alias("proposed"))
    rows = write_and_read(rows, work_dir(spark, "personal"))
    c = rows.select("row", "base", F.explode("proposed").alias("c")).select("row", "base", "c.*")
    holds = F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    c = form_features(c.withColumn("exact", holds).drop("base"))
    c = c.withColumn("personal", (F.col("exact") | F.col("before").rlike(CREDENTIAL) | F.col("value").rlike(SPELLED)).cast("double"))
    chosen = scored(write_and_read(c, work_dir(spark, "candidates")))
    names = F.array(*map(F.lit, [*EXACT, *CANDIDATES]))
    named = lambda spans: F.transform(F.array_sort(spans), lambda s: F.struct(s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end")))
    spans = F.col("base")
    if chosen is not None:
        added = chosen.where("not exact").groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("added"))
        rows = rows.join(added, "row", "left")
        spans = F.when(F.col("added").isNull(), spans).otherwise(F.concat(spans, "added"))
    return rows.select(F.col("id").alias(id_col), named(F.col("base")).alias("base"), named(spans).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[redacted]") -> Column:
    """text with every span replaced by mark; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(s, span):
        gap = F.substring(text, s["at"] + 1, F.greatest(span["start"] - s["at"], F.lit(0)))
        new = F.when(span["start"] >= s["at"], F.concat(s["out"], gap, F.lit(mark))).otherwise(s["out"])
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), new.alias("out"))

    return F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in EXACT]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
