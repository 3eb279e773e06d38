"""Allow and block pages by url rules, and block the aliases of blocked pages.

Pages name each other as redirects and canonical links. These edges, and those
from an address to its plain form, make groups of addresses for one page. A
page that no rule fits takes its group's verdict: allowed if any address of the
group is explicitly allowed, else blocked if any is blocked, else allowed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.llm.components import connected_components, spread
from redd.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the path starts with the rule's."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"


def _host(url: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), upper, upper.lower())


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null.

    One expression holds all rules, so this suits rule lists of up to some hundreds.
    """
    longest_first = sorted(rules, key=lambda r: -len(r.text))
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def address(url: Column) -> Column:
    """What a server sees of the url: host, path and query, as //host/path?query; null without a host."""
    host = _host(url)
    return F.when(host != "", F.concat(F.lit("://"), host, _path(url), F.regexp_extract(url, _ADDRESS, 3)))


def plain_address(url: Column) -> Column:
    """The address without a www or m host, tracking parameters, a page suffix or a closing slash."""
    steps = [
        (r"^://(www|m)\.(?=[^/?]*\.)", "://"),
        (r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)=[^&]*(&|$)", ""),
        (r"[?&]+$", ""),
        (r"(/index)?\.html?(?=$|\?)", ""),
        (r"/+(?=$|\?)", ""),
    ]
    return reduce(lambda text, step: F.regexp_replace(text, *step), steps, address(url))


def _without_dots(path: Column) -> Column:
    """The path with its steps ``.`` and ``..`` taken."""

    def step(kept: Column, part: Column) -> Column:
        up = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")


def resolved(target: Column, url: Column) -> Column:
    """The url that a link's target means on the page ``url``; null for places within the page and for schemes without a host."""
    scheme = "^[A-Za-z][A-Za-z0-9+.-]*:"
    own = F.regexp_extract(target, "^[^?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(_path(url), r"(?s)^/(.*/)?", 1))
    path = F.when(own == "", _path(url)).when(own.startswith("/"), own).otherwise(F.concat(folder, own))
    return (
        F.when(target.rlike(f"{scheme}//"), target)
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(~target.rlike(f"{scheme}|^#|^$"), F.concat(F.lit("://"), _host(url), _without_dots(path), F.regexp_extract(target, "[?#].*$", 0)))
    )


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges (a, b) between addresses of the same page: plain forms, canonical links and redirects of the html.

    Targets may be relative to the page. Those without an address, and nulls, give no edge.
    """
    tags = (
        r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""",
        r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)""",
    )
    targets = [F.replace(F.regexp_extract(html, tag, 1), F.lit("&amp;"), F.lit("&")) for tag in tags]
    targets = [resolved(t, F.col(url)) for t in targets]
    ends = F.explode(F.array(plain_address(F.col(url)), *map(plain_address, targets)))
    return pages.select(address(F.col(url)).alias("a"), ends.alias("b")).filter("a != b")


def judge_urls(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``, which are replaced if they exist.

    ``links``: edges between addresses as from alias_links. A page's own rule
    decides; ``rule`` is null where none fits. A url that is null or has no host
    has an empty host and path, no aliases, and is allowed.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    groups = cut_lineage(connected_components(links), "url-groups")
    own = matching_rule(_host(F.col("node")), _path(F.col("node")), rules)["verdict"]
    verdicts = groups.groupBy("component").agg(F.max(own == "allow").alias("allowed"), F.max(own == "block").alias("blocked"))
    blocked = verdicts.filter("blocked and not coalesce(allowed, false)").select(F.col("component").alias("of"))
    aliases = groups.join(spread(blocked), F.col("component") == F.col("of")).select(F.col("node").alias("_blocked"))

    judged = pages.withColumns({"host": _host(F.col(url)), "path": _path(F.col(url)), "_address": address(F.col(url))})
    judged = judged.withColumn("_own", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(spread(aliases), F.col("_address") == F.col("_blocked"), "left")
    inherited = F.when(F.col("_blocked").isNotNull(), "block").otherwise("allow")
    return judged.select(
        *pages.columns, "host", "path", F.col("_own.rule").alias("rule"), F.coalesce("_own.verdict", inherited).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every page's url."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages.select("page_id", "url"), alias_links(pages)).drop("url")
