"""URL filter: host and path rules first, then a character language-model ratio.

The URLs that a rule decides train two character models, one for accepted and one for
rejected URLs. Each predicts a character from up to four before it, falling back to
shorter contexts. A URL that no rule fits is judged by the difference of its mean
log-likelihoods, against a threshold set on decided URLs that were held out of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.stages import staged

# (verdict, host, path prefix)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
ORDER = 4
# Weight of the shorter context's estimate, in characters seen.
BACKOFF = 2.0
ALPHABET = 256
PAD = "\u0002"
# Grams whose ratios are sent to all tasks.
BROADCAST_GRAMS = 10_000


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule (verdict, rule) that fits, or null. A host covers its subdomains."""

    def fits(rule) -> Column:
        _, h, p = rule
        return ((host == h) | host.endswith(f".{h}")) & path.startswith(p)

    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1])))
    found = [F.when(fits(r), F.struct(F.lit(r[0]).alias("verdict"), F.lit(r[1] + r[2]).alias("rule"))) for r in ordered]
    return F.coalesce(*found)


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """Each character of a URL with the ORDER characters before it."""
    padded = F.concat(F.lit(PAD * ORDER), "url")
    places = F.sequence(F.lit(1), F.char_length("url"))
    full = urls.where(F.char_length("url") > 0)
    return full.select(*keep, F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER + 1)))).alias("gram"))


def gram_scores(urls: DataFrame) -> DataFrame:
    """Log-likelihood difference (accepted minus rejected) for each gram of ``urls``.

    ``urls`` has url and the 0/1 columns allow and block, which say whose model a URL
    trains. Returns (gram, n, ratio), n being how often the gram stands in all URLs.
    """
    counts = _grams(urls, "allow", "block").groupBy("gram").agg(
        F.sum("allow").alias("allow"), F.sum("block").alias("block"), F.count("*").alias("n")
    )
    counts = staged(counts, "grams")
    total = counts.agg(F.sum("allow"), F.sum("block")).first()
    model = counts.select("gram", "n", F.lit(1 / ALPHABET).alias("p_allow"), F.lit(1 / ALPHABET).alias("p_block"))
    for k in range(ORDER + 1):
        tail, context = F.substring("gram", ORDER + 1 - k, k + 1), F.substring("gram", ORDER + 1 - k, k)
        seen = counts.groupBy(tail.alias("tail")).agg(F.sum("allow").alias("n_allow"), F.sum("block").alias("n_block"))
        model = model.withColumn("tail", tail).join(seen, "tail")
        if k:
            around = counts.groupBy(context.alias("context")).agg(F.sum("allow").alias("of_allow"), F.sum("block").alias("of_block"))
            model = model.withColumn("context", context).join(around, "context")
        else:
            model = model.withColumns({"of_allow": F.lit(total[0] or 0), "of_block": F.lit(total[1] or 0)})
        chance = {
            f"p_{c}": (F.col(f"n_{c}") + BACKOFF * F.col(f"p_{c}")) / (F.col(f"of_{c}") + BACKOFF) for c in ("allow", "block")
        }
        model = model.select("gram", "n", *[v.alias(c) for c, v in chance.items()])
    return model.select("gram", "n", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def mean_ratios(grams: DataFrame, ratios: DataFrame) -> DataFrame:
    """(page_id, mean): the mean ratio of each page's grams.

    The commonest grams, which nearly all URLs share, meet their ratios without a shuffle;
    none of the others makes up more than one part in BROADCAST_GRAMS of all.
    """
    common = F.broadcast(ratios.orderBy(F.desc("n"), "gram").limit(BROADCAST_GRAMS).select("gram", "ratio"))
    rest = grams.join(common, "gram", "left_anti").join(ratios.select("gram", "ratio"), "gram")
    return grams.join(common, "gram").unionByName(rest).groupBy("page_id").agg(F.avg("ratio").alias("mean"))


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Judge every page's url: (page_id, host, path, rule, verdict, score).

    ``pages`` needs page_id and url. score is the mean log-likelihood difference less the
    threshold; without a fitting rule, 0 or more means allow. Empty and null URLs score
    0. If the rules leave one side without examples, the other model decides nothing:
    scores are then 0 too.
    """
    judged = pages.select("page_id", "url").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    fold = F.pmod(F.xxhash64("page_id"), F.lit(5))
    side = {c: F.coalesce((F.col("found.verdict") == c).cast("int"), F.lit(0)) for c in ("allow", "block")}
    judged = judged.withColumns({f"is_{c}": v for c, v in side.items()})
    training = judged.select("url", *[(F.col(f"is_{c}") * (fold != 0).cast("int")).alias(c) for c in side])
    scores = staged(mean_ratios(_grams(judged, "page_id"), staged(gram_scores(training), "ratios")), "scores")
    rated = judged.join(scores, "page_id", "left")
    held = rated.where(fold == 0)
    means = held.agg(*[F.avg(F.when(F.col(f"is_{c}") == 1, F.col("mean"))) for c in side]).first()
    both = all(m is not None for m in means)
    score = F.col("mean") - sum(means) / 2 if both else F.lit(0.0)
    score = F.coalesce(score, F.lit(0.0))
    learned = F.when(score >= 0, F.lit("allow")).otherwise(F.lit("block"))
    return rated.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), score.alias("score")
    )
