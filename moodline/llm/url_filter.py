"""URL allowlist and blocklist filtering using a sort-merge range join.

A host is keyed by its reversed labels: ``www.example.net`` becomes ``net/example/www/``. A host and all its
subdomains then form one key interval, and any two intervals are nested or disjoint. Rules and URLs are sorted
together, and a single pass maintains a stack of open intervals. Neither side is broadcast, so rule lists can be of
any size. A task holds only the rules for one host and its parent domains at a time.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.session import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 20
_BOUNDARY_CHARS = 300


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_part(url_col: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _HOST_AND_PATH, group), F.lit(""))


def _host_key(suffix: str = "/") -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "/"), F.lit(suffix))


@dataclass
class _HostRules:
    """The rules for one host, keyed by path prefix."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for prefix in {
            path[:length] for length in self.path_lengths
        } & self.verdicts.keys():
            yield self.host + prefix, self.verdicts[prefix]


def _match_sorted_urls(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in a partition sorted by key. Rows with a non-null verdict are rules; the rest are URLs."""
    host_stack: list[_HostRules] = []
    for batch in batches:
        results = []
        for key, host, path, verdict in zip(
            *batch.select(["key", "host", "path", "verdict"]).to_pydict().values()
        ):
            while host_stack and not key.startswith(host_stack[-1].key):
                host_stack.pop()
            if verdict is None:
                matching_rules = (
                    rule
                    for rules in reversed(host_stack)
                    for rule in rules.fitting(path)
                )
                results.append(
                    max(
                        matching_rules,
                        key=lambda rule: len(rule[0]),
                        default=(None, default),
                    )
                )
                continue
            if not host_stack or host_stack[-1].key != key:
                host_stack.append(_HostRules(key, host))
            host_stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(["id", "host", "path"])
        urls = urls.append_column(
            "rule", pa.array([rule for rule, _ in results], pa.string())
        )
        yield urls.append_column(
            "verdict", pa.array([verdict for _, verdict in results], pa.string())
        )


def _range_boundaries(urls: DataFrame, n_ranges: int) -> list[str]:
    """Return keys that split the URLs into roughly equal ranges. They only balance load, so a small sample suffices."""
    n_samples = n_ranges * _SAMPLES_PER_RANGE
    sample = urls.select(F.substring("key", 1, _BOUNDARY_CHARS)).sample(
        min(1.0, n_samples / max(urls.count(), 1)), 0
    )
    keys = sorted(row[0] for row in sample.collect())
    return [keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)] if keys else []


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return one row per page with its id, ``host``, ``path``, the best matching ``rule`` and the ``verdict``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path follows up
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``, which is ``allow`` or ``block``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match (host plus path) wins. Ties go to the
    longer host and then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.
    A rule with a null path matches every path. Rules without a valid host or verdict are ignored.

    Duplicate pages and null ids are handled like any other rows. Other columns of either table are not read.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    n_ranges = shuffle_partitions(pages.sparkSession)
    # Salt the key so a hot host can be split across partitions. Salted keys stay within their host's interval.
    urls = pages.select(
        F.col(id_col).alias("id"),
        _lower_ascii(_url_part(url_col, 1)).alias("host"),
        _url_part(url_col, 2).alias("path"),
        F.hex(F.hash(id_col, url_col)).alias("salt"),
    ).select("id", "host", "path", F.concat(_host_key("/?"), "salt").alias("key"))
    boundaries = _range_boundaries(urls, n_ranges)

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    valid_rules = rules.filter(
        F.col("host").rlike(r"\A[^/?#]+\z") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    valid_rules = valid_rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    # "0" sorts right after "/", so it is the interval's upper bound. Replicate each rule to every range it overlaps.
    overlapping_ranges = F.sequence(
        get_range_id(_host_key()), get_range_id(_host_key("0"))
    )
    replicated_rules = valid_rules.withColumn("key", _host_key()).withColumn(
        "range_no", F.explode(overlapping_ranges)
    )
    merged = urls.withColumn("range_no", get_range_id("key")).unionByName(
        replicated_rules, allowMissingColumns=True
    )
    sorted_rows = merged.repartitionById(n_ranges, "range_no").sortWithinPartitions(
        "key"
    )

    schema = f"id {urls.schema['id'].dataType.simpleString()}, host STRING, path STRING, rule STRING, verdict STRING"
    return sorted_rows.mapInArrow(
        lambda batches: _match_sorted_urls(batches, default), schema
    ).withColumnRenamed("id", id_col)
