"""URL rules looked up in a sorted array of digests.

The 64-bit xxhash digests of all rules are one sorted file, which every Python
worker maps into memory. All parts of a batch of URLs that a rule could name are
hashed and found by binary search at once. The rule's stored text then confirms
each hit, so two texts with one digest cannot be mistaken for each other.
"""

from __future__ import annotations

import io
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.tables import table, with_arrays, write_bytes
from casetrends.session import work_dir

VERDICTS = ALLOW, BLOCK = "allow", "block"
#: Rules of the web corpus: host and path, and the verdict.
CORPUS_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def rule_files(rules: dict[str, str]) -> dict[str, bytes]:
    """Array files: sorted digests; and the rules' texts in that order, each behind its verdict's number, and their bounds."""
    order = sorted(rules, key=xxhash.xxh64_intdigest)
    texts = [bytes([VERDICTS.index(rules[rule])]) + rule.encode() for rule in order]
    arrays = {
        "digests": np.array([xxhash.xxh64_intdigest(rule) for rule in order], np.uint64),
        "bounds": np.append(0, np.cumsum([len(x) for x in texts])).astype(np.int64),
        "texts": np.frombuffer(b"".join(texts), np.uint8) if texts else np.zeros(1, np.uint8),
    }
    out = {}
    for part, values in arrays.items():
        file = io.BytesIO()
        np.save(file, values)
        out[part] = file.getvalue()
    return out


@lru_cache(4)
def mapped(name: str) -> list[np.ndarray]:
    return [np.load(SparkFiles.get(f"{name}.{part}.npy"), mmap_mode="r") for part in ("digests", "bounds", "texts")]


def find(keys: list[str], digests: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> dict[int, str]:
    """Verdicts of those of the ``keys`` that are rules, by the key's position."""
    wanted = np.array([xxhash.xxh64_intdigest(key) for key in keys], np.uint64)
    low, high = np.searchsorted(digests, wanted), np.searchsorted(digests, wanted, "right")
    out = {}
    for i in np.flatnonzero(low < high).tolist():
        for at in range(low[i], high[i]):
            text = texts[bounds[at]:bounds[at + 1]].tobytes()
            if text[1:] == keys[i].encode():
                out[i] = VERDICTS[text[0]]
    return out


def probes(host: str, path: str, sizes: list[int]) -> list[str]:
    """Every text that a rule for this host and path can have: the longest first, of equal ones that with more host."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    found = [(len(h) + n, len(h), h + path[:n]) for h in hosts if h for n in sizes if n <= len(path)]
    return [text for _, _, text in sorted(found, reverse=True)]


def judge(pages: DataFrame, rules: dict[str, str], keep: list[Column | str], url: str = "url",
          default: str = ALLOW) -> DataFrame:
    """``keep`` columns of each row, with ``host``, ``path``, ``rule`` and ``verdict`` of its URL.

    A rule such as ``example.com/en/`` fits its host and all subdomains, if the URL's path
    starts with the rule's; of several the longest wins. Without a rule the verdict is
    ``default``. A URL that is null or has no ``://`` has an empty host and path, and no rule.
    """
    spark, name = pages.sparkSession, f"rules-{uuid.uuid4().hex}"
    for part, content in rule_files(rules).items():
        path = work_dir(spark, "llm", f"{name}.{part}.npy")
        write_bytes(spark, path, content)
        spark.sparkContext.addFile(path)  # Spark copies it to every executor, also to those that join later
    sizes = sorted({len(rule) - rule.index("/") for rule in rules})

    def look_up(batch: pa.RecordBatch) -> list[pa.Array]:
        keys = [probes(h, p, sizes) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
        verdicts = find([key for own in keys for key in own], *mapped(name))
        rule, verdict, at = [], [], 0
        for own in keys:
            hit = next((k for k in range(len(own)) if at + k in verdicts), None)
            rule.append(None if hit is None else own[hit])
            verdict.append(default if hit is None else verdicts[at + hit])
            at += len(own)
        return [batch["host"], batch["path"], pa.array(rule, pa.string()), pa.array(verdict, pa.string())]

    part = [F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    host = F.translate(part[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return with_arrays(pages, keep, {"host": host, "path": part[1]}, look_up,
                       "host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page of the ``pages`` table may be used, by the rules of the web corpus."""
    return judge(table(spark, data_dir, "pages"), CORPUS_RULES, ["page_id"])


#: The same result, as one statement for DuckDB.
PAGE_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id,
           coalesce(translate(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages
), judged AS (
    SELECT *, CASE
        WHEN ('.' || host) LIKE '%.www.example.com' AND path LIKE '/en/%' THEN 'www.example.com/en/'
        WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/en/%' THEN 'example.com/en/'
        WHEN ('.' || host) LIKE '%.net' AND path LIKE '/es/%' THEN 'net/es/'
        WHEN ('.' || host) LIKE '%.net' AND path LIKE '/fr/%' THEN 'net/fr/'
        WHEN ('.' || host) LIKE '%.com' AND path LIKE '/%' THEN 'com/' END AS rule
    FROM parts
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('example.com/en/', 'net/es/', 'net/fr/') THEN 'block' ELSE 'allow' END AS verdict
FROM judged
"""
