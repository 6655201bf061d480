"""Allow and block rules for urls, looked up by hash.

A rule names a host and the start of a path. It fits that host, all of its
subdomains, and every path that begins so. Each url is expanded into the
host suffixes and leading folders that a rule could name. These expressions
meet the rules in an equi-join on the first digits of their SHA-256, so a long
rule list is never compared url by url. The full digest of host and path then
confirms a rule, and the longest confirmed one decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that urls and rules are joined on.
SHORT = 8
_NEW = ["host", "path", "rule", "verdict"]


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of a url; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return _lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _short(expression: Column) -> Column:
    return F.substring(F.sha2(expression, 256), 1, SHORT)


def _rule_table(rules: DataFrame) -> DataFrame:
    """Each rule with the expression it is found by: its host and the folders its path names in full."""
    host, path = _lower(F.coalesce("host", F.lit(""))), F.coalesce("path", F.lit(""))
    folders = F.substring(path, F.lit(1), F.length(path) - F.length(F.substring_index(path, "/", -1)))
    return rules.where(F.col("verdict").isin("allow", "block")).select(
        _short(F.concat(host, folders)).alias("short"),
        F.sha2(F.concat(host, path), 256).alias("digest"),
        F.size(F.split(host, r"\.")).alias("labels"),
        _slashes(path).alias("folders"),
        F.length(path).alias("path_length"),
        F.struct(
            F.length(F.concat(host, path)).alias("length"),
            F.length(host).alias("host_length"),
            F.col("verdict"),
            F.concat(host, path).alias("rule"),
        ).alias("found"),
    ).distinct()


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their url.

    ``rules`` has (host, path, verdict), with ``allow`` or ``block`` as verdict;
    rows with another one are passed over. The longest fitting rule decides; of
    equally long ones that with the longer host, and of equal ones ``block``. A
    url without a fitting rule has a null ``rule`` and the verdict
    ``otherwise``. A null url, or one without ``://``, has an empty host and
    path. Repeated rows stay repeated. Columns of ``pages`` that have a new
    one's name are replaced.
    """
    table = _rule_table(rules)
    # Only host suffixes and folders of a length that some rule has can meet one.
    shapes = table.select("labels", "folders").distinct().collect()
    kept = [c for c in pages.columns if c.lower() not in _NEW]
    # Copies of a row are judged once, so a url that is very frequent is one row here.
    rows = pages.groupBy(*[F.col(f"`{c}`") for c in kept]).agg(F.count("*").alias("_copies"))
    host, path = url_parts(F.col(f"`{url}`"))
    rows = rows.withColumn("_host", host).withColumn("_path", path)

    def expression(labels: int, folders: int) -> Column:
        suffix = F.substring_index("_host", ".", -labels)
        start = F.concat(F.substring_index("_path", "/", folders), F.lit("/")) if folders else F.lit("")
        fits = (F.size(F.split("_host", r"\.")) >= labels) & (_slashes(F.col("_path")) >= folders)
        return F.when(fits, F.struct(suffix.alias("suffix"), _short(F.concat(suffix, start)).alias("short"), F.lit(labels).alias("labels"), F.lit(folders).alias("folders")))

    expressions = [expression(r["labels"], r["folders"]) for r in shapes]
    if not expressions:
        expressions = [F.lit(None).cast("struct<suffix:string,short:string,labels:int,folders:int>")]
    asked = rows.withColumn("_x", F.explode(F.array(*expressions)))
    meets = (F.col("_x.short") == table["short"]) & (F.col("_x.labels") == table["labels"]) & (F.col("_x.folders") == table["folders"])
    joined = asked.join(table, meets, "left")
    begins = F.substring(F.col("_path"), F.lit(1), F.col("path_length"))
    confirmed = F.when(F.sha2(F.concat("_x.suffix", begins), 256) == F.col("digest"), F.col("found"))
    keys = [F.col(f"`{c}`") for c in [*kept, "_host", "_path", "_copies"]]
    best = joined.groupBy(*keys).agg(F.max(confirmed).alias("_best"))
    return best.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(
        *keys[: len(kept)],
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"),
    )
