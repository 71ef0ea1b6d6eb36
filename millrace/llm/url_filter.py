"""URL filtering with host and path allow/block rules, stored in memory-mapped arrays of sorted digests.

Spark hashes and sorts the rules into shard files. Each executor fetches them once, and its Python workers share
them through the page cache. Each batch of URLs is looked up by binary search, first by host and parent domain, then
by path prefix at each length those domains have rules for. Digest matches are verified against the stored key.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    size,
    split,
    translate,
    xxhash64,
)

from millrace.llm.batches import (
    hash_strings,
    map_texts,
    cache_per_worker,
    expand_ranges,
    text_or_empty,
)
from millrace.session import new_work_dir
from millrace.sources.storage import Folder

_SHARD_BYTES = 32 << 20
_BYTES_PER_ENTRY = 32
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlIndex:
    """URL rule index stored as shard files in a shared directory, partitioned by digest modulo the shard count."""

    folder: str
    shards: tuple[str, ...]
    most_labels: int
    digest_bits: int


def build_url_index(
    rules: DataFrame, max_bytes: int = 8 << 30, digest_bits: int = 64
) -> UrlIndex:
    """Build an index from rules with a `host`, a `path` (empty or starting with `/`) and a `verdict` (allow or block).

    A null path is treated as empty. Block takes precedence among rules with the same host and path. Raises ValueError
    if a rule is malformed or the index could exceed `max_bytes` of disk per executor. Lowering `digest_bits` only
    increases hash collisions. Tasks write shards directly, so Arrow must have access to the session's shared directory.
    """
    spark = rules.sparkSession
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    is_valid = expr(
        "host RLIKE '^[^/?#]+$' AND (path = '' OR path LIKE '/%') AND verdict IN ('allow', 'block')"
    )
    estimated_bytes, max_labels, num_malformed = rules.agg(
        F.sum(2 * (octet_length("host") + _BYTES_PER_ENTRY) + octet_length("path")),
        F.max(size(split("host", r"\."))),
        count_if(~coalesce(is_valid, lit(False))),
    ).first()
    if num_malformed:
        raise ValueError(
            f"{num_malformed} rules lack a plain host, a path that starts with / or a verdict"
        )
    if (estimated_bytes or 0) > max_bytes:
        raise ValueError(
            f"the index could take {estimated_bytes} bytes, more than max_bytes"
        )

    rule_entries = rules.selectExpr(
        "concat(host, path) AS key", "verdict", "int(NULL) AS length"
    )
    host_entries = rules.selectExpr(
        "host AS key", "string(NULL) AS verdict", "length(path) AS length"
    )
    agg_exprs = [
        F.max("verdict").alias("verdict"),
        collect_set("length").alias("path_lengths"),
    ]
    entries = rule_entries.union(host_entries).groupBy("key").agg(*agg_exprs)
    entries = entries.withColumn(
        "digest", shiftright(xxhash64("key"), 64 - digest_bits)
    )
    num_shards = math.ceil((estimated_bytes or 1) / _SHARD_BYTES)
    sharded_df = entries.withColumn(
        "shard", pmod("digest", lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")

    index_dir = new_work_dir(spark)
    filenames = [""] * num_shards
    uri = Folder(spark, index_dir).uri()
    manifest = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _write(shard, uri), "shard int, name string"
    )
    for shard, filename in manifest.collect():
        filenames[shard] = filename
    return UrlIndex(index_dir, tuple(filenames), max_labels or 0, digest_bits)


def apply_url_rules(
    pages: DataFrame, index: UrlIndex, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the `rule` matching each `url` (null if none) and its `verdict` (`default` if none).

    The host spans from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path continues up to `?`
    or `#`. Both are empty if the URL is null or has no `://`. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest match takes precedence, with ties broken by the longer host.
    Rows are evaluated independently and never dropped, and empty input returns no rows. Existing columns with the
    same names as the output columns are replaced.
    """
    spark = pages.sparkSession
    for filename in filter(None, index.shards):
        spark.sparkContext.addFile(f"{index.folder}/{filename}")
    get_index = cache_per_worker(
        spark, _MappedIndex, index.shards, index.most_labels, index.digest_bits
    )
    host = _ascii_lower(regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1))
    parsed_df = pages.withColumns(
        {"host": host, "path": regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2)}
    )
    match = map_texts(
        concat("host", "path"),
        lambda urls: get_index().best_rules(urls),
        "rule string, verdict string",
    )
    return parsed_df.withColumns(
        {"rule": match["rule"], "verdict": coalesce(match["verdict"], lit(default))}
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _write(entries: pa.Table, uri: str) -> pa.Table:
    """Write one shard as an uncompressed, single-batch Arrow file that can be memory-mapped and searched in place.

    Each task attempt uses a unique filename, so a failure can leave an orphaned file but never a corrupt shard.
    """
    sorted_entries = entries.drop_columns("shard").sort_by("digest").combine_chunks()
    filesystem, root = pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    filesystem.create_dir(root)
    filename = f"url-rules-{uuid.uuid4().hex}.arrow"
    with filesystem.open_output_stream(f"{root}/{filename}") as stream, pa.ipc.new_file(
        stream, sorted_entries.schema
    ) as writer:
        writer.write_table(sorted_entries)
    return pa.table({"shard": entries["shard"][:1], "name": [filename]})


class _MappedIndex:
    def __init__(self, names: tuple[str, ...], max_labels: int, digest_bits: int):
        files = {
            shard: pa.memory_map(SparkFiles.get(name))
            for shard, name in enumerate(names)
            if name
        }
        self._shards = {
            shard: pa.ipc.open_file(file).get_batch(0) for shard, file in files.items()
        }
        self._count = len(names)
        self._most_labels = max_labels
        self._shift = 64 - digest_bits

    def best_rules(self, urls: pa.Array) -> pa.Array:
        """Return the longest matching rule and its verdict for each concatenated host and path."""
        url_parts = [url.partition("/") for url in urls.to_pylist()]
        domains = {
            host: self._domains(host) for host in {host for host, _, _ in url_parts}
        }
        path_lengths = self._probe(
            {domain for suffixes in domains.values() for domain in suffixes},
            "path_lengths",
        )
        candidates = [
            [
                domain + (slash + rest)[:length]
                for domain in domains[host]
                for length in path_lengths.get(domain, ())
            ]
            for host, slash, rest in url_parts
        ]
        verdicts = self._probe({key for keys in candidates for key in keys}, "verdict")
        matches = [
            max(filter(verdicts.get, keys), key=len, default=None)
            for keys in candidates
        ]
        columns = {
            "rule": pa.array(matches, pa.string()),
            "verdict": pa.array(map(verdicts.get, matches), pa.string()),
        }
        return pa.record_batch(columns).to_struct_array()

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, longest first, limited to the maximum label count of any rule."""
        labels = host.split(".")
        return [
            ".".join(labels[-count:])
            for count in range(min(len(labels), self._most_labels), 0, -1)
        ]

    def _probe(self, lookup_keys: set[str], column: str) -> dict:
        """Map each key found in the index to its `column` value, resolving digest collisions by comparing keys."""
        keys = pa.array(lookup_keys, pa.string())
        digests = hash_strings(keys).view(np.int64) >> self._shift
        values_by_key = {}
        for shard, entries in self._shards.items():
            key_idx = np.flatnonzero(digests % self._count == shard)
            shard_digests = entries["digest"].to_numpy()
            starts = np.searchsorted(shard_digests, digests[key_idx], "left")
            probe_idx, row_idx = expand_ranges(
                starts,
                np.searchsorted(shard_digests, digests[key_idx], "right") - starts,
            )
            hits = entries.take(row_idx)
            hits = hits.filter(pc.equal(hits["key"], keys.take(key_idx[probe_idx])))
            values_by_key.update(zip(hits["key"].to_pylist(), hits[column].to_pylist()))
        return values_by_key
