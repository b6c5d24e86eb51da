"""URL verdicts by weighted vocabulary, under explicit host and path rules.

An Aho-Corasick automaton finds the vocabulary's terms in host and path in
one pass.  A hit counts where it is a word of its own, that is, where no
letter or digit touches it.  One strict term, or SOFT_LIMIT different soft
ones, blocks a URL.
"""

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Terms that alone mark a site as adult, gambling, drug sale or spam.
STRICT_TERMS = ("adult", "casino", "escort", "hentai", "porn", "porno", "sex", "spam", "viagra", "xxx")
# Terms that do so only together.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "dating", "discount", "download", "free", "girls", "jackpot",
    "loan", "loans", "pills", "poker", "popup", "slots", "torrent", "track", "tracker", "win",
)
SOFT_LIMIT = 2
# (verdict, host and path): a rule holds for its host and all subdomains where
# the path begins with the rule's; the longest rule decides.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def vocabulary_verdicts(addresses: list[str], strict, soft, soft_limit: int) -> list[str]:
    """allow or block for each address (host and path, in lower case)."""
    terms = ahocorasick.Automaton()
    for weight, words in ((1, soft), (soft_limit, strict)):
        for w in words:
            terms.add_word(w.lower(), (w.lower(), weight))
    terms.make_automaton()
    out = []
    for a in addresses:
        hits = {}
        for end, (word, weight) in terms.iter(a):
            first = end + 1 - len(word)
            if not (first and a[first - 1].isalnum()) and not a[end + 1 : end + 2].isalnum():
                hits[word] = weight
        out.append("block" if sum(hits.values()) >= soft_limit else "allow")
    return out


def url_parts(url):
    """Host (A-Z in lower case) and path; both empty without '://' or URL."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.coalesce(F.regexp_extract(after, r"^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def deciding_rule(host, path, rules):
    """The longest rule that fits, as struct<verdict, rule>; else null."""
    fitting = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):  # the longest is asked first
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fitting)
    return fitting


def judge_urls(pages: DataFrame, rules=RULES, strict=STRICT_TERMS, soft=SOFT_TERMS, soft_limit: int = SOFT_LIMIT, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of pages: id_col, host, path, rule (the one that decides, else
    null) and verdict (the rule's, else the vocabulary's).

    A null URL, or one without '://', has an empty host and path, which no
    term matches: it is allowed.  Repeated rows each give a row.
    """

    def judge(batches):
        for b in batches:
            addresses = [h + p.lower() for h, p in zip(b.column("host").to_pylist(), b.column("path").to_pylist())]
            verdicts = pa.array(vocabulary_verdicts(addresses, strict, soft, soft_limit), pa.string())
            yield b.append_column("by_words", verdicts)

    host, path = url_parts(pages[url_col])
    given = pages.select(pages[id_col].alias("id"), host.alias("host"), path.alias("path"))
    kind = given.schema["id"].dataType.simpleString()
    found = given.mapInArrow(judge, f"id {kind}, host string, path string, by_words string")
    found = found.withColumn("by_rule", deciding_rule(F.col("host"), F.col("path"), rules))
    return found.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", "by_words").alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages to keep, judged by their URLs alone."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
