"""URL filter: explicit rules for hosts and paths, and a classifier for every address without one.

The classifier is a logistic regression on hashed character sequences of host and path. It is
trained from a small labelled table of addresses; the one below serves where no other is given.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

# Rules: a host with all its subdomains, and how the path must begin.
ALLOW = ("org/", "com/fr/")
BLOCK = ("example.org/es/", "example.org/en/1", "com/de/")

# Invented addresses under reserved names, labelled by what such a site would offer.
UNWANTED = """www.casino-royal.example.com/en/4120 lucky-casino.example.net/slots m.online-casino.example.org/fr/311 poker-win.example.com/es/87 blog.big-win.example.net/jackpot
    sports-bets.example.com/en/6021 www.live-bets.example.net/de/402 betting-tips.example.org/free m.free-spins.example.com/en/99 free-gift.example.net/claim
    diet-pills.example.com/fr/5518 www.discount-pills.example.net/order blog.cheap-meds.example.org/en/731 cheap-watches.example.com/de/2204 m.cheap-loans.example.net/apply
    adult-video.example.com/en/18 blog.adult-chat.example.net/es/640 www.hot-adult.example.org/en/3377 xxx-cams.example.com/free sex-dates.example.net/fr/925 m.porn-tube.example.org/video
    ads-server.example.com/en/1290 m.best-ads.example.net/banner click-track.example.org/de/56 www.ad-tracker.example.com/en/8104 track-users.example.net/page?id=7
    link-farm.example.com/seo www.content-farm.example.net/en/477 spam-mail.example.org/fr/6203 blog.spam-links.example.com/buy buy-followers.example.net/es/33
    crypto-double.example.com/en/2951 m.fast-cash.example.net/de/118 win-prize.example.org/survey www.download-crack.example.com/en/7406 warez-files.example.net/en/60""".split()
WANTED = """www.example.org/en/1204 blog.example.com/en/2019/notes news.example.net/fr/politique/311 m.example.com/de/wetter/42 library.example.org/catalogue/history
    school.example.net/courses/mathematics museum.example.org/en/visit university.example.com/research/physics weather.example.net/today/north garden.example.org/plants/roses
    kitchen.example.com/recipes/bread travel.example.net/es/ciudades city.example.org/council/minutes science.example.com/articles/ocean books.example.net/review/novel
    docs.example.org/guide/install wiki.example.com/en/Theory forum.example.net/thread/8812 journal.example.org/volume/7/issue/2 health.example.com/en/sleep
    the-herald.example.net/local/9 northern-station.example.org/timetable thorn.example.com/en/5155.html another.example.net/fr/204 tion.example.org/de/77?page=2
    ontario.example.com/parks interest.example.net/en/4410 therapy.example.org/en/12 nation.example.com/history/3 theatre.example.net/season m.thread.example.com/en/6158
    station.example.net/en/7817 www.there.example.com/es/809 www.others.example.net/fr/176 blog.weather.example.com/en/3265 www.herring.example.org/en/9623""".split()
BUCKETS = 1 << 16
SIZES = (3, 4, 5)
# The labelled table holds far more unwanted addresses than the web, so blocking takes more than even odds.
UNWANTED_FROM = 0.75


def parts(url: str) -> tuple[str, str]:
    """Host and path: the host ends at the first slash, question mark or hash, the path at the latter two."""
    rest = url.partition("://")[2] if "://" in url else url
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host, slash + path


def buckets(host: str, path: str) -> list[int]:
    """Hashed character sequences of an address, each once; those of host and path differ."""
    found = set()
    for kind, text in (("h", f".{host}."), ("p", path)):
        found.update(kind + text[i : i + n] for n in SIZES for i in range(len(text) - n + 1))
    return sorted({zlib.crc32(g.encode()) % BUCKETS for g in found})


def train(labelled: Sequence[tuple[str, int]], steps: int = 1000, ridge: float = 0.003) -> np.ndarray:
    """Weights of the hashed sequences and, last, the bias. `labelled` pairs addresses with 1 for unwanted, 0 for wanted."""
    features = [np.array([*buckets(*parts(url)), BUCKETS]) for url, _ in labelled]
    labels, weights = np.array([y for _, y in labelled], float), np.zeros(BUCKETS + 1)
    rows, columns = np.repeat(np.arange(len(features)), [len(f) for f in features]), np.concatenate([*features, np.zeros(0, int)])
    scale = 1 / np.sqrt(np.bincount(rows, minlength=len(features)))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.bincount(rows, weights[columns], len(features)) * scale)) - labels
        weights -= np.bincount(columns, (error * scale)[rows], BUCKETS + 1) / 2 + ridge * weights
    return weights


def unwanted(weights: np.ndarray, host: str, path: str) -> float:
    """The probability that an address is unwanted; 0 for one without a host."""
    if not host:
        return 0.0
    found = [*buckets(host, path), BUCKETS]
    return float(1 / (1 + np.exp(-weights[found].sum() / np.sqrt(len(found)))))


def judged(pages: DataFrame, weights: np.ndarray, url: str = "url", allow: Sequence[str] = ALLOW, block: Sequence[str] = BLOCK) -> DataFrame:
    """Add host, path, rule, unwanted and verdict (allow or block), replacing columns of those names.

    The longest rule that fits decides; without one the classifier does. An address that is null or
    has no `://` has an empty host and path, fits no rule and is allowed.
    """
    made = ["host", "path", "rule", "unwanted", "verdict"]
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    address = r"(?s)://([^/?#]*)([^?#]*)"
    kept = [c for c in pages.columns if c not in made]
    split = pages.select(*kept, F.coalesce(F.translate(F.regexp_extract(url, address, 1), upper, lower), F.lit("")).alias("host"),
                         F.coalesce(F.regexp_extract(url, address, 2), F.lit("")).alias("path"))
    rule = F.lit(None).cast("string")
    for text in sorted((*allow, *block), key=len):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        rule = F.when(fits, text).otherwise(rule)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [unwanted(weights, h, p) for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield batch.append_column("unwanted", pa.array(scores, pa.float64()))

    ruled = split.withColumn("rule", rule)
    scored = ruled.mapInArrow(run, ruled.withColumn("unwanted", F.lit(0.0)).schema)
    return scored.withColumn("verdict", F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isin(*block) | (F.col("unwanted") >= UNWANTED_FROM), "block").otherwise("allow"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits and whether the address is allowed."""
    weights = train([(u, 1) for u in UNWANTED] + [(u, 0) for u in WANTED])
    return judged(read_table(spark, tables_dir, "pages").select("page_id", "url"), weights).select("page_id", "host", "path", "rule", "verdict", "unwanted")
