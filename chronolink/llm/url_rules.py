"""Host and path rules looked up in a sorted array of hashes.

The rules are one file: sorted 64-bit xxhash keys, the offsets of the rule strings, and
the strings.  Spark hands the file to every executor, whose Python workers map it into
memory and share its pages.  An address is looked up under each host suffix and path
prefix that a rule could have, by one binary search for a whole batch, and a found key
counts only if the stored string is the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolink.session import shared_work_dir

#: The rule file is handed to every executor, so its number of rules is bounded.
MOST_RULES = 50_000_000


def _rule_file(rules: Iterable[tuple[str, str]]) -> bytes:
    """Header (rules, host and path lengths), these lengths, keys, offsets, then a verdict byte and string for each rule."""
    actions = dict((rule, action) for action, rule in rules)
    if len(actions) > MOST_RULES:
        raise ValueError(f"{len(actions)} rules; at most {MOST_RULES} can be sent to the executors")
    ordered = sorted((xxhash.xxh64_intdigest(rule.encode()), rule) for rule in actions)
    texts = [(b"A" if actions[rule] == "allow" else b"B") + rule.encode() for _, rule in ordered]
    hosts = np.unique([rule.index("/") for rule in actions]).astype("<i8")
    paths = np.unique([len(rule) - rule.index("/") for rule in actions]).astype("<i8")
    keys = np.array([key for key, _ in ordered], dtype="<u8")
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype("<i8")
    header = np.array([len(keys), len(hosts), len(paths)], "<i8")
    return b"".join([*(part.tobytes() for part in (header, hosts, paths, keys, offsets)), *texts])


def _share(spark: SparkSession, content: bytes) -> str:
    """Writes the file to the shared folder, gives it to all executors and returns its name there."""
    target = shared_work_dir(spark, "url-rules")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(target)
    return target.rsplit("/", 1)[1]


class RuleArray:
    """A memory-mapped rule file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n, hosts, paths = raw[:24].view("<i8")
        ends = 24 + 8 * np.cumsum([0, hosts, paths, n, n + 1])
        self.host_lengths = raw[ends[0]:ends[1]].view("<i8").tolist()
        self.path_lengths = raw[ends[1]:ends[2]].view("<i8").tolist()
        self.keys = raw[ends[2]:ends[3]].view("<u8")
        self.offsets = raw[ends[3]:ends[4]].view("<i8")
        self.texts = raw[ends[4]:]

    def candidates(self, host: str, path: str) -> list[str]:
        """Every string that would fit this address, of those lengths that rules have."""
        starts = [len(host) - n for n in self.host_lengths if n <= len(host)]
        hosts = [host[at:] for at in starts if at == 0 or host[at - 1] == "."]
        return [h + path[:n] for n in self.path_lengths if n <= len(path) for h in hosts]

    def find(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
        """The longest fitting rule and its verdict for each address; None where none fits."""
        options = [self.candidates(h, p) for h, p in zip(hosts, paths)]
        flat = [x for each in options for x in each]
        owner = np.repeat(np.arange(len(options)), [len(x) for x in options])
        wanted = np.fromiter((xxhash.xxh64_intdigest(x.encode()) for x in flat), np.uint64, len(flat))
        rules: list[str | None] = [None] * len(hosts)
        verdicts: list[str | None] = [None] * len(hosts)
        if not len(self.keys):
            return rules, verdicts
        first = np.searchsorted(self.keys, wanted)
        for i in np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == wanted):
            at, row, text = first[i], owner[i], flat[i]
            while at < len(self.keys) and self.keys[at] == wanted[i]:
                stored = self.texts[self.offsets[at]:self.offsets[at + 1]].tobytes()
                if stored[1:] == text.encode() and len(text) > len(rules[row] or ""):
                    rules[row], verdicts[row] = text, "allow" if stored[:1] == b"A" else "block"
                at += 1
        return rules, verdicts


@lru_cache(maxsize=4)
def _opened(name: str) -> RuleArray:
    return RuleArray(SparkFiles.get(name))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each address.

    A rule is a verdict (``allow`` or ``block``) and a host with a path, such as
    ``example.com/en/``.  It fits its host and all subdomains if the address's path starts with
    the rule's; the longest fitting rule wins, and where none fits ``rule`` is null and
    the verdict is ``otherwise``.  Addresses without ``://``, null ones included, have an empty host and
    path.  Columns of ``pages`` with the names of the new ones are replaced.
    """
    name = _share(pages.sparkSession, _rule_file(rules))
    address = F.coalesce(F.col(url_col), F.lit(""))
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = pages.drop(*({"rule", "verdict"} & set(pages.columns))).withColumns({
        "host": F.translate(F.regexp_extract(address, pattern, 1), upper, upper.lower()),
        "path": F.regexp_extract(address, pattern, 2),
    })
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in split.schema) + ", rule string, verdict string"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, verdict = _opened(name).find(batch["host"].to_pylist(), batch["path"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array([v or otherwise for v in verdict], pa.string())],
                names=[*batch.schema.names, "rule", "verdict"])

    return split.mapInArrow(judge, fields)
