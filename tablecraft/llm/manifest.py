"""A Merkle manifest: one root digest for a dataset, and a proof for each record.

Records are leaves. Inside a group (say, a language) leaves stand in order of
their ids; every two neighbours are hashed into a node of the next level until
one is left, and the groups' roots form one more such tree. A change of any
record changes the root, and a record's proof, the digests beside its way up,
shows that it belongs to the dataset without any other record.

A leaf's place comes from counting, not from sorting records. Each group keeps
a bitmap of its ids, compressed to the 64-bit words that have any bit set. A
directory says how many ids lie before each word, so a leaf's place is that
number plus the bits below its own. Leaves are then put into arrays of
``SLOTS`` places, keyed by group and place, and each array is reduced by all
its levels in one task. The arrays' top nodes go the same way.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.batches import with_columns
from tablecraft.session import scratch_path

LEVELS = 12
SLOTS = 1 << LEVELS
# Bits of an id's word number that one step of the directory covers.
STEP = 15


def digest(*parts: str | Column) -> Column:
    """SHA-256 of the parts one after another, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*columns: str | Column) -> Column:
    """The leaf of a record: each value as its length in bytes, a colon and itself, and ``-`` for NULL."""
    def field(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(field, columns))


def folded(leaf: str | Column, left: str = "left", right: str = "right") -> Column:
    """The root that a leaf and the digests beside its way lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(F.arrays_zip(F.col(left).alias("l"), F.col(right).alias("r")), start,
                       lambda node, side: digest(side["l"], node, side["r"]))


def proof_digest(left: str = "left", right: str = "right") -> Column:
    """One digest for a whole proof: its sibling digests from the leaf up."""
    return F.sha2(F.concat_ws("", F.zip_with(left, right, lambda a, b: F.concat(a, b))), 256)


def prove(records: DataFrame, leaf_col: str, id_col: str, group_col: str) -> DataFrame:
    """Every row of ``records`` with its proof.

    ``left`` and ``right`` list, from the leaf up to ``root``, the digest on
    either side of the row's way, empty where there is none; ``subroot`` is the
    root of the row's group. All columns of ``records`` come back in ``record``.

    A NULL group is one like any other and comes first. Ids are integers. An id
    stands for one leaf: rows that repeat it share its place, and where their
    leaves differ, the tree holds the smallest and the others do not verify.
    A row without an id takes its place from its own digest, before all ids.
    """
    rows = records.select(
        F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit("")).alias("group"),
        F.col(id_col).isNotNull().alias("known"),
        F.coalesce(F.col(id_col).cast("bigint"), F.conv(F.substring(leaf_col, 1, 15), 16, 10).cast("bigint")).alias("id"),
        F.col(leaf_col).alias("digest"),
        F.struct(*records.columns).alias("record"),
    )
    rows = _written(rows.withColumn("word", F.shiftright("id", 6)))
    leaves = _written(_placed(rows))
    largest = leaves.agg(F.max("count")).first()[0] or 0
    proofs = _proofs(leaves, largest)
    groups = _written(_top_nodes(leaves, largest))
    last = Window.orderBy("group")  # One row per group.
    nodes = groups.select(
        F.lit("").alias("group"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("count"),
        (F.row_number().over(last) - 1).cast("bigint").alias("position"),
        "digest",
        F.struct("group").alias("record"),
    )
    tops = _proofs(nodes, groups.count()).select(
        F.col("record.group").alias("group"), *[F.col(c).alias(f"top_{c}") for c in ("left", "right", "root")]
    )
    return proofs.join(tops, "group").select(
        "record",
        *[F.concat(c, f"top_{c}").alias(c) for c in ("left", "right")],
        F.col("root").alias("subroot"),
        F.col("top_root").alias("root"),
    )


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder, so that no later step repeats its work."""
    path = scratch_path(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(rows: DataFrame) -> DataFrame:
    """``group``, ``count`` (its leaves), ``position``, ``digest`` and ``record`` of every row."""
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = rows.groupBy("group", "known", "word").agg(F.bit_or(bit).alias("bits"))
    words = _written(words.withColumn("ids", F.bit_count("bits").cast("bigint")))
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    return rows.join(_directory(words), ["group", "known", "word"]).select(
        "group", "count", (F.col("before") + below).alias("position"), "digest", "record"
    )


def _directory(words: DataFrame, bits: int = 58) -> DataFrame:
    """``words`` with ``before``, the ids of their group in earlier words, and ``count``, all ids of the group.

    Words are counted up inside runs of ``2 ** STEP``, the runs by the same
    rule, and so on, so no task ever sees more than that many in a row.
    """
    def earlier(window: Window) -> Column:
        return F.coalesce(F.sum("ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    if bits <= STEP:
        whole = Window.partitionBy("group")
        return words.withColumns({"before": earlier(whole.orderBy("known", "word")), "count": F.sum("ids").over(whole)})
    words = words.withColumn("run", F.shiftright("word", STEP))
    runs = words.groupBy("group", "known", F.col("run").alias("word")).agg(F.sum("ids").alias("ids"))
    outer = _directory(runs, bits - STEP).select("group", "known", F.col("word").alias("run"), F.col("before").alias("outer"), "count")
    inner = words.withColumn("inner", earlier(Window.partitionBy("group", "known", "run").orderBy("word")))
    return inner.join(outer, ["group", "known", "run"]).withColumn("before", F.col("outer") + F.col("inner")).drop("run", "outer", "inner")


def _slots(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("slot", F.shiftright("position", LEVELS))


def tree_levels(leaves: list[str], whole: bool) -> list[list[str]]:
    """The levels above ``leaves``, themselves first: up to one node if they are ``whole``, else ``LEVELS`` of them."""
    levels = [leaves]
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        low = levels[-1]
        levels.append([hashlib.sha256("".join(low[i : i + 2]).encode()).hexdigest() for i in range(0, len(low), 2)])
    return levels


def _array_levels(nodes: pa.Table) -> tuple[np.ndarray, list[list[str]]]:
    """The places of one slot array's rows in it, and its levels."""
    places = nodes["position"].to_numpy() % SLOTS
    digests = nodes["digest"].to_numpy(zero_copy_only=False)
    # Rows that repeat an id share a place; the smallest digest is written last.
    order = np.argsort(digests, kind="stable")[::-1]
    leaves = np.empty(places.max() + 1, object)
    leaves[places[order]] = digests[order]
    return places, tree_levels(leaves.tolist(), nodes["count"][0].as_py() <= SLOTS)


def _climbed(nodes: DataFrame) -> DataFrame:
    """The top node of every slot array, as a node of the level above."""
    def run(table: pa.Table) -> pa.Table:
        top = _array_levels(table)[1][-1][0]
        count = -(-table["count"][0].as_py() // SLOTS)
        row = {"group": table["group"][0], "count": count, "position": table["slot"][0], "digest": top}
        return pa.table({k: pa.array([v.as_py() if isinstance(v, pa.Scalar) else v]) for k, v in row.items()})

    arrays = _slots(nodes.select("group", "count", "position", "digest")).groupBy("group", "slot")
    return arrays.applyInArrow(run, "group string, count bigint, position bigint, digest string")


def _top_nodes(nodes: DataFrame, largest: int) -> DataFrame:
    """``group`` and ``digest`` of every group's root; ``largest`` is the most nodes that a group has."""
    nodes = _climbed(nodes)
    return nodes.select("group", "digest") if largest <= SLOTS else _top_nodes(nodes, -(-largest // SLOTS))


def _proofs(nodes: DataFrame, largest: int) -> DataFrame:
    """``group``, ``position``, ``record``, ``left``, ``right`` and ``root`` of every node, up to its group's root."""
    above = _climbed(nodes)
    if largest > SLOTS:
        above = _proofs(_written(above.withColumn("record", F.struct("position"))), -(-largest // SLOTS)).drop("record")
    else:
        none = F.array().cast("array<string>")
        above = above.select("group", "position", none.alias("left"), none.alias("right"), F.col("digest").alias("root"))

    def run(table: pa.Table, above: pa.Table) -> pa.Table:
        places, levels = _array_levels(table)
        sides = {}
        for name, step in (("left", -1), ("right", 1)):
            columns = []
            for height, level in enumerate(levels[:-1]):
                at = places >> height
                beside = np.array(["", *level, ""], object)[at + 1 + step]
                columns.append(np.where(at % 2 == (step < 0), beside, ""))
            columns += [np.full(len(places), side, object) for side in above[name][0].as_py()]
            values = np.stack(columns, axis=1).ravel() if columns else []
            ends = np.arange(len(places) + 1, dtype=np.int32) * len(columns)
            sides[name] = pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.string()))
        roots = pa.array([above["root"][0].as_py()] * len(places), pa.string())
        return pa.table({"record": table["record"], "group": table["group"], "position": table["position"], **sides, "root": roots})

    schema = with_columns(nodes, "record", "group string, position bigint, left array<string>, right array<string>, root string")
    arrays = _slots(nodes).groupBy("group", "slot")
    return arrays.cogroup(above.groupBy("group", "position")).applyInArrow(run, schema)
