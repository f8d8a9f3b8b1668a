"""Near-duplicate documents by b-bit MinHash, with every link confirmed.

Documents are linked when their sets of word shingles are similar enough, and
grouped by the links. Equal sets are collapsed first, so exact copies cost one
row each. Band keys of MinHash signatures then bring together sets that may be
linked; packed low bits of the signatures tell which of those are worth a full
comparison; and whole shingle sets confirm each link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstat.llm.shingles import MinHash, estimated_similarity, pack, shingle_set
from deskstat.llm.text import text_udf
from deskstat.operators.graph import connected_components
from deskstat.session import bounded_broadcast, cut_lineage

ROWS_PER_BAND = 7
# Chance that two sets just similar enough share no band at all.
MISS_CHANCE = 1e-5
# Standard errors by which an estimate may fall short of the threshold before
# the pair is left uncompared.
ESTIMATE_MARGIN = 5

# Sets compared with each other in one task: at most about this many shingles
# and documents. Larger candidate groups are split into blocks.
BLOCK_SHINGLES = 2_000_000
BLOCK_DOCUMENTS = 10_000

_SKETCH = "n_shingles bigint, set_key binary, bands array<bigint>, signature binary"


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Returns for each row of ``docs`` its ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (true for the document that stands for its component). Other
    columns are ignored, whatever their names. Ids are numbers or text.

    A null, empty or blank text has no shingles and is linked with nothing.
    Repeated rows share a verdict. Rows with a null id join the component of
    an equal text but never name one; alone, they have a null component and
    are kept.
    """
    bands = math.ceil(math.log(MISS_CHANCE) / math.log(1 - (percent / 100) ** ROWS_PER_BAND))
    hasher = MinHash(bands, ROWS_PER_BAND)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    sketch = text_udf(_sketcher(hasher, shingle_words), _SKETCH)
    sketches = cut_lineage(texts.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"),
                           "sketches")

    sets = cut_lineage(
        sketches.where("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("set_id"), F.any_value("n_shingles").alias("n_shingles"),
             F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature")), "sets")
    links = _links(texts, sets, hasher, percent, shingle_words)
    components = (sets.select("set_key", "set_id")
                  .join(connected_components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
                  .select("set_key", F.coalesce("component", "set_id").alias("component_id")))

    component = F.coalesce("component_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_key").join(components, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def _sketcher(hasher: MinHash, shingle_words: int):
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, keys, bands, signatures = [], [], [], []
        for text in texts:
            shingles = shingle_set(text.as_py() or b"", shingle_words)
            sizes.append(len(shingles))
            if len(shingles):
                minima = hasher.minima(shingles)
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append(hasher.band_keys(minima))
                signatures.append(pack(minima))
            else:
                keys.append(None)
                bands.append(None)
                signatures.append(None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["n_shingles", "set_key", "bands", "signature"])
    return sketch


def _links(texts: DataFrame, sets: DataFrame, hasher: MinHash, percent: int,
           shingle_words: int) -> DataFrame:
    """Confirmed links between different sets, enough to connect each component."""
    groups = cut_lineage(connected_components(_shared_bands(sets))
                         .withColumnRenamed("node", "set_id").join(sets.drop("set_key", "bands"), "set_id"),
                         "candidates")
    sizes = groups.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES),
                   F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    tasks = math.ceil((groups.agg(F.sum("n_shingles")).first()[0] or 0) / BLOCK_SHINGLES * 8) or 1

    # A group of one block shares its task with other small groups. Of a larger
    # group, every two blocks meet in a task of their own.
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    meetings = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own),
                    lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
        F.xxhash64("component", "meeting"))
    members = groups.join(sizes, "component").select(
        "set_id", "component", "signature", "blocks", F.explode(meetings).alias("meeting"))
    members = members.select("set_id", "component", "signature", task.alias("task"))

    candidates = (texts.join(bounded_broadcast(members), texts["doc_id"] == members["set_id"])
                  .select("task", "component", "set_id", "signature", "text"))
    link = sets.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")).schema
    return candidates.groupBy("task").applyInArrow(_confirmer(hasher.bands * hasher.rows, percent, shingle_words), link)


def _shared_bands(sets: DataFrame) -> DataFrame:
    """Link each set to the smallest one that shares a band key with it."""
    members = sets.select("set_id", F.explode("bands").alias("band"))
    first = (members.groupBy("band").agg(F.min("set_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("band", "first"))
    return members.join(first, "band").where("set_id != first").select("set_id", "first")


def _confirmer(functions: int, percent: int, shingle_words: int):
    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("set_id", "ascending")])
        groups = table["component"].to_numpy()
        ends = [*(np.flatnonzero(groups[1:] != groups[:-1]) + 1), len(groups)]
        roots = np.arange(len(groups))
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            sets = [shingle_set(t.as_py(), shingle_words) for t in table["text"][start:end]]
            packed = np.frombuffer(b"".join(table["signature"][start:end].to_pylist()), np.uint64)
            roots[start:end] = start + link_sets(sets, packed.reshape(end - start, -1), functions, percent)
        linked = np.flatnonzero(roots != np.arange(len(groups)))
        return pa.table({"a": table["set_id"].take(linked), "b": table["set_id"].take(roots[linked])})
    return confirm


def link_sets(sets: list[np.ndarray], signatures: np.ndarray, functions: int, percent: int) -> np.ndarray:
    """For each set, the first set that it is connected with.

    A set is compared only with sets that it isn't yet connected with. Every
    set outside the largest component is compared with all of those, so no
    link between two components is missed, though most pairs inside the
    largest one are never formed.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(flat), np.int32)
    share = percent / 100
    spread = math.sqrt((share + 1 / 16) * (1 - share) / functions) * 16 / 15
    least = share - ESTIMATE_MARGIN * spread

    root = np.arange(count)
    waiting = np.ones(count, bool)
    while True:
        largest = np.bincount(root, minlength=count).argmax()
        rest = np.flatnonzero(waiting & (root != largest))
        if not len(rest):
            return root
        one = rest[0]
        waiting[one] = False
        others = np.flatnonzero(root != root[one])
        others = others[estimated_similarity(signatures[one], signatures[others], functions) >= least]
        if not len(others):
            continue
        mine = flat[starts[one]:starts[one + 1]]
        marked[mine] = 1
        shared = np.array([marked[flat[starts[o]:starts[o + 1]]].sum() for o in others])
        marked[mine] = 0
        union = sizes[one] + sizes[others] - shared
        for label in np.unique(root[others[100 * shared >= percent * union]]):
            merged = min(label, root[one])
            root[(root == label) | (root == root[one])] = merged
