"""URL filtering by host and path rules, and by a learned score where no rule fits.

A rule names a host and the start of a path, such as ``example.org/es/``, with a
verdict.  It fits its host and all subdomains, and of the rules that fit a URL
the longest decides.  URLs without a rule are judged by a logistic regression on
hashed character n-grams of host and path, trained from a small labelled table.

A null URL or one without ``://`` has an empty host and path; it has no n-grams,
so the model's intercept alone decides.  Repeated URLs get the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
GRAMS = (3, 4, 5)

# Rule and verdict. The part up to the first slash is the host, the rest the start of the path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))

# A starter table of labelled URLs, made up on reserved host names. Replace it with reviewed URLs of your own crawl.
BLOCKED_URLS = """
http://casino.example.com/play  http://online-casino.example.net/en/bonus  http://best-poker.example.com/win
http://poker-room.example.net/free-chips  http://slots-jackpot.example.org/spin  http://sports-bets.example.com/odds
http://bets-today.example.net/en/12  http://win-money.example.com/now  http://cheap-pills.example.org/buy
http://pills-store.example.net/viagra  http://online-pharmacy.example.com/cialis  http://adult-chat.example.net/live
http://adult-video.example.com/en/3  http://xxx-cams.example.org/free  http://porn-tube.example.net/watch
http://sex-dating.example.com/girls  http://ads.example.com/click  http://track-ads.example.net/pixel
http://adserver.example.org/banner  http://click-tracker.example.com/redirect  http://spam-links.example.net/seo
http://link-farm.example.com/backlinks  http://payday-loans.example.org/apply  http://fast-cash.example.net/loan
http://replica-watches.example.com/sale  http://free-download.example.net/crack  http://warez.example.org/keygen
http://torrent-free.example.com/movie  http://lottery-winner.example.net/claim  http://free-gift.example.com/prize
""".split()
ALLOWED_URLS = """
http://news.example.com/world/2024  http://www.example.org/about  http://blog.example.net/en/spring-garden
http://library.example.org/books/history  http://university.example.com/research/physics  http://docs.example.net/guide/install
http://museum.example.org/de/ausstellung  http://weather.example.com/en/forecast  http://recipes.example.net/fr/soupe
http://wiki.example.org/en/river  http://school.example.com/es/clases  http://m.example.net/en/4821.html
http://www.travel.example.com/fr/lyon  http://health.example.org/en/sleep  http://science.example.net/articles/77
http://garden.example.com/en/roses.html  http://city.example.org/services  http://music.example.net/en/concert
http://blog.theatre.example.com/en/1203  http://kitchen.example.org/es/pan  http://journal.example.net/issue/9
http://www.bank.example.com/contact  http://nature.example.org/en/birds  http://code.example.net/project/readme
http://m.sports.example.com/en/match-report  http://opera.example.org/de/programm  http://law.example.net/en/contracts
http://farm.example.com/en/harvest  http://hotel.example.net/en/rooms  http://history.example.org/fr/moyen-age
""".split()


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host: after the first ``://`` up to ``/ ? #``, A-Z lower-cased. Path: from there up to ``? #``."""
    url = F.coalesce(url, F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), upper, lower),
            F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1))


def longest_rule(host: F.Column, path: F.Column, rules: tuple = RULES) -> tuple[F.Column, F.Column]:
    """The longest rule that fits and its verdict; both null where none fits."""
    fitting, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):  # a longer rule is tested before all shorter ones
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        fitting, verdict = F.when(fits, rule).otherwise(fitting), F.when(fits, says).otherwise(verdict)
    return fitting, verdict


def features(hosts: list[str], paths: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hashed bucket of every character n-gram of the hosts and paths."""
    rows, buckets = [], []
    for kind, texts in ((1, hosts), (2, paths)):
        data = [f"^{t}$".encode() if t else b"" for t in texts]
        codes = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
        row = np.repeat(np.arange(len(data)), [len(d) for d in data])
        for n in GRAMS:
            if len(codes) < n:
                continue
            parts = [codes[k:len(codes) - n + 1 + k] for k in range(n)]
            hashed = reduce(lambda h, c: (h ^ c) * np.uint64(0x100000001B3), parts, np.uint64(kind * 31 + n))
            inside = row[:len(row) - n + 1] == row[n - 1:]
            rows.append(row[:len(row) - n + 1][inside])
            buckets.append(((hashed ^ (hashed >> np.uint64(29))) % np.uint64(BUCKETS)).astype(np.int64)[inside])
    return (np.concatenate(rows), np.concatenate(buckets)) if rows else (np.empty(0, int), np.empty(0, int))


def _means(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, values, n) / np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))


def train(hosts: list[str], paths: list[str], blocked: np.ndarray, steps: int = 400, rate: float = 2.0,
          decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic regression for the blocked class; the last one is the intercept."""
    rows, buckets = features(hosts, paths)
    scale = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=len(hosts)), 1))
    weights = np.zeros(BUCKETS + 1)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-_means(weights[buckets], rows, len(hosts)) - weights[-1])) - blocked
        weights[:-1] -= rate * (np.bincount(buckets, (error * scale)[rows], BUCKETS) / len(hosts) * 10 + decay * weights[:-1])
        weights[-1] -= rate * error.mean()
    return weights


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_score`` for every page.

    ``labelled`` is a reviewed table ``(url, blocked 0/1)`` that fits in memory;
    ``blocked_score`` is the model's probability, also where a rule decides.
    """
    host, path = host_and_path(F.col("url"))
    seen = labelled.where("blocked is not null").select(host.alias("host"), path.alias("path"), "blocked").toPandas()
    weights = train(list(seen["host"]), list(seen["path"]), seen["blocked"].to_numpy(float))

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            rows, buckets = features(list(hosts), list(paths))
            yield pd.Series(1 / (1 + np.exp(-_means(weights[buckets], rows, len(hosts)) - weights[-1])))

    found, says = longest_rule(F.col("host"), F.col("path"), rules)
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .select("page_id", "host", "path", found.alias("rule"), says.alias("ruled"), score("host", "path").alias("blocked_score"))
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
                    "blocked_score"))
