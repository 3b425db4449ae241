"""A manifest of documents: one digest for all of them, and a proof for each.

Every document is a leaf. The leaves of a language stand in the order of their
ids; neighbours are hashed together, level by level, up to the language's digest,
and the languages' digests likewise up to the root. With its proof, the digests
met beside the way up, a document can be checked against the root alone.

Leaves are not sorted to find their places. Per language and 32,768 ids a bitmap
says which ids there are, and a directory how many rows come before; a leaf's
place is that count and the bits below its own. Leaves then go to the arrays of
4,096 neighbouring places, each reduced twelve levels at once.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.storage import materialised

#: Levels that are reduced at once; an array has two to this power places.
HEIGHT = 12
#: Ids in a bitmap: two to this power, as Spark's bitmap functions have it.
BITMAP = 15
NODE = "tree long, slot long, total long, digest string"


def _field(value: F.Column) -> F.Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(doc_id="doc_id", source="source", lang="lang", n_chars="n_chars", text="text") -> F.Column:
    """SHA-256 (hex) of a document's fields, each as UTF-8 length, colon and value, or ``-`` if null."""
    fields = (F.col(c) if isinstance(c, str) else c for c in (doc_id, source, lang, n_chars, text))
    return F.sha2(F.concat(*map(_field, fields)), 256)


def parent(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def levels(nodes: list[str], height: int) -> list[list[str]]:
    """``nodes`` and the levels above them; a last node without neighbour is hashed alone."""
    found = [nodes]
    for _ in range(height):
        below = found[-1]
        found.append([parent(*below[at : at + 2]) for at in range(0, len(below), 2)])
    return found


def climb(digest: str, slot: int, total: int, siblings: list[str]) -> str:
    """The top of a tree of ``total`` nodes, from one node and the siblings on its way, which are used up."""
    while total > 1:
        if slot ^ 1 >= total:
            digest = parent(digest)
        else:
            beside = siblings.pop(0)
            digest = parent(beside, digest) if slot & 1 else parent(digest, beside)
        slot, total = slot >> 1, (total + 1) >> 1
    return digest


def _array(nodes: pa.Table, height: int) -> tuple[list[int], list[list[str]]]:
    """Places of ``nodes`` in their array, and its levels up to the next array or the top."""
    slots = [slot & ((1 << height) - 1) for slot in nodes["slot"].to_pylist()]
    array = [""] * len(slots)
    for slot, digest in zip(slots, nodes["digest"].to_pylist(), strict=True):
        array[slot] = digest
    return slots, levels(array, min(height, (nodes["total"][0].as_py() - 1).bit_length()))


def _above(nodes: pa.Table, height: int) -> pa.Table:
    _, found = _array(nodes, height)
    total = (nodes["total"][0].as_py() + (1 << height) - 1) >> height
    slot = nodes["slot"][0].as_py() >> height
    return pa.table({"tree": [nodes["tree"][0].as_py()], "slot": [slot], "total": [total], "digest": found[-1]})


def _prove(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """``nodes`` with the siblings on their way to the root, as one text."""
    if not len(nodes):
        return nodes.append_column("proof", pa.array([], pa.string()))
    slots, found = _array(nodes, height)
    rest = above["proof"][0].as_py()
    proofs = [
        "".join(level[(slot >> up) ^ 1] for up, level in enumerate(found[:-1]) if (slot >> up) ^ 1 < len(level)) + rest
        for slot in slots
    ]
    return nodes.append_column("proof", pa.array(proofs, pa.string()))


def _rounds(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` of one or more trees, and what is left of them after each round of arrays."""
    found, most = [nodes], nodes.agg(F.max("total")).first()[0] or 1
    while len(found) == 1 or most > 1:
        arrays = found[-1].select("tree", "slot", "total", "digest").groupBy("tree", F.shiftright("slot", height))
        found.append(materialised(arrays.applyInArrow(lambda table: _above(table, height), NODE), "manifest"))
        most = (most + (1 << height) - 1) >> height
    return found


def _proofs(rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The first nodes of ``rounds`` with their proofs, given those of the last ones."""
    for nodes in reversed(rounds[:-1]):
        schema = nodes.withColumn("proof", F.lit("")).schema
        arrays = nodes.groupBy("tree", F.shiftright("slot", height)).cogroup(above.groupBy("tree", "slot"))
        above = arrays.applyInArrow(lambda left, right: _prove(left, right, height), schema)
    return above


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``tree`` (one for each language, null first), ``slot`` and the tree's ``total``.

    ``leaves`` has ``doc_id``, ``lang`` and ``digest``. Where ids repeat or are
    missing, bits can't tell rows apart: such a bitmap's rows are counted off in
    order of id (null first) and digest.
    """
    first = F.lit(-(1 << 62))
    keyed = leaves.withColumns(
        {
            "name": F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")),
            "part": F.coalesce(F.shiftright(F.col("doc_id").cast("long"), BITMAP), first),
            "bit": F.col("doc_id").cast("long").bitwiseAND((1 << BITMAP) - 1),
        }
    )
    bitmaps = materialised(
        keyed.groupBy("name", "part").agg(F.bitmap_construct_agg("bit").alias("bits"), F.count("*").alias("rows")), "bitmaps"
    )
    counts = bitmaps.select("name", "part", "rows")
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    trees = counts.groupBy("name").agg(F.sum("rows").alias("total"))
    trees = trees.withColumn("tree", F.row_number().over(Window.orderBy("name")).cast("long") - 1)
    directory = counts.select("name", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    index = bitmaps.join(directory, ["name", "part"]).join(trees, "name")
    found = keyed.join(index, ["name", "part"])
    whole = F.bitmap_count("bits") == F.col("rows")
    byte = (F.col("bit") / 8).cast("int")
    own = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    below = own.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int)) - 1"))
    rank = F.bitmap_count(F.substring("bits", F.lit(1), byte)) + F.bit_count(below)
    counted = F.row_number().over(Window.partitionBy("name", "part").orderBy("doc_id", "digest")) - 1
    columns = [*leaves.columns, "tree", "total"]
    return (
        found.where(whole).select(*columns, (F.col("before") + rank).alias("slot"))
        .unionByName(found.where(~whole).drop("bits").select(*columns, (F.col("before") + counted).alias("slot")))
    )


def proved_documents(documents: DataFrame, received: F.Column | None = None, height: int = HEIGHT) -> DataFrame:
    """The manifest of ``documents``, one row for each of theirs.

    Columns: ``doc_id``, ``lang``, ``leaf``, ``subroot`` (of the language),
    ``root``, ``proof`` (the digests beside the way from leaf to root, joined)
    and ``folded_root``: the root that follows from the proof and ``received``,
    the leaf digest of the document as someone else has it, by default the same.

    Every row is a leaf, nulls and repeated rows too; rows that share language
    and id stand in order of their digests. An empty table has no rows.
    """
    digest = leaf_digest()
    leaves = materialised(
        documents.select("doc_id", "lang", digest.alias("digest"), (digest if received is None else received).alias("received")),
        "leaves",
    )
    rounds = _rounds(materialised(placed_leaves(leaves), "placed-leaves"), height)
    subroots = rounds[-1]
    groups = subroots.count()
    above = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("slot"), F.lit(groups).cast("long").alias("total"), "digest")
    top = _rounds(above, height)
    root = top[-1].first()
    upper = _proofs(top, top[-1].withColumn("proof", F.lit("")), height)
    upper = upper.select(F.col("slot").alias("tree"), F.lit(0).cast("long").alias("slot"), "proof")
    proved = _proofs(rounds, upper, height).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")

    def fold(batches):
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in ("received", "slot", "total", "tree", "proof")), strict=True)
            roots = []
            for digest, slot, total, tree, proof in rows:
                siblings = [proof[at : at + 64] for at in range(0, len(proof), 64)]
                roots.append(climb(climb(digest, slot, total, siblings), tree, groups, siblings))
            yield batch.append_column("folded_root", pa.array(roots, pa.string()))

    folded = proved.mapInArrow(fold, proved.withColumn("folded_root", F.lit("")).schema)
    return folded.select(
        "doc_id", "lang", F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).alias("root"), "proof", "folded_root"
    )


def verified_manifest(documents: DataFrame, received: F.Column) -> DataFrame:
    """Per document its digests, a digest of its proof, and whether the received one is unchanged."""
    return proved_documents(documents, received).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
