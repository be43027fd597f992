"""The trie of all beginnings that conversations share, from one ROLLUP.

The turns of a conversation stand side by side in columns t1 to t8; longer ones go on
in further rows of eight.  Each row carries the node at which its first
column starts, so a single ``GROUP BY start, ROLLUP (t1, .., t8)`` counts the
beginnings of every length at once, and ``grouping_id`` tells their lengths.

A node is known by its depth and a 128-bit number: the turns on its path, each
hashed with its place, combined by exclusive or.  The numbers of a row's start
therefore come from running totals, not from earlier rounds.

A second ROLLUP gives the sums over subtrees.  Seen in the order of their
ids, each conversation adds the nodes below the beginning it shares with
earlier ones.  The bytes of that shared beginning are what storing the trie saves
on it, and a leaf counts for the one conversation that added it.

Defined results: turns are ordered by turn, role and text, nulls first; null
roles and texts are empty; repeated rows are repeated turns; conversations without turns
are members of the root alone; a null id is a conversation of its own and the
smallest; without conversations there are no nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerkit.llm.ordered import joined_sha256, placed_turns
from layerkit.llm.tables import stored
from layerkit.operators.joins import broadcast_if_small

WIDTH = 8
# Rows of one conversation that pass through one window.
RUN_ROWS = 4096
# Ids that are joined to one text before their digest is taken.
ID_BLOCK = 65536

_TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
_NODE = ["depth", "a", "b"]
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def _xor(columns: list[Column]) -> Column:
    total = F.lit(0).cast("long")
    for column in columns:
        total = total.bitwiseXOR(F.coalesce(column, F.lit(0)))
    return total


def _before(values: dict[str, Column], window) -> dict[str, Column]:
    return {name: F.coalesce(value.over(window), F.lit(0)) for name, value in values.items()}


def turn_rows(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Rows of ``WIDTH`` turns: conv, block, t1.., and depth, a, b and bytes of the node where they start.

    ``conversations`` lists all ids, those without turns too.
    """
    hashed = placed_turns(turns).select(
        "conv",
        F.col("place").alias("place"),
        F.struct(
            F.xxhash64(F.lit(1), "place", "role", "text").alias("a"),
            F.xxhash64("text", "role", "place", F.lit(2)).alias("b"),
            F.octet_length("text").cast("long").alias("bytes"),
        ).alias("t"),
    )
    block, column = F.floor((F.col("place") - 1) / WIDTH), (F.col("place") - 1) % WIDTH
    wide = hashed.groupBy("conv", block.alias("block")).agg(
        *[F.max(F.when(column == i, F.col("t"))).alias(name) for i, name in enumerate(_TURNS)]
    )
    # Every conversation has a first row, with or without turns.
    ids = conversations.select(F.struct(F.col("conv_id").cast("long").alias("id")).alias("conv"), F.lit(0).cast("long").alias("block"))
    wide = ids.distinct().join(wide, ["conv", "block"], "full_outer")
    own = {lane: _xor([F.col(t)[lane] for t in _TURNS]) for lane in ("a", "b")}
    own["bytes"] = sum((F.coalesce(F.col(t)["bytes"], F.lit(0)) for t in _TURNS), F.lit(0).cast("long"))
    wide = wide.withColumns({f"own_{name}": value for name, value in own.items()}).withColumn("run", F.floor(F.col("block") / RUN_ROWS))
    totals = {"a": F.bit_xor("own_a"), "b": F.bit_xor("own_b"), "bytes": F.sum("own_bytes")}
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    rows = wide.withColumns(_before(totals, earlier("conv", "run").orderBy("block")))
    # Only conversations of more than RUN_ROWS rows have further runs.
    long = wide.where("run > 0").select("conv").distinct()
    runs = wide.join(broadcast_if_small(long), "conv", "left_semi").groupBy("conv", "run").agg(*[v.alias(f"own_{n}") for n, v in totals.items()])
    runs = runs.select("conv", "run", *[v.alias(f"run_{n}") for n, v in _before(totals, earlier("conv").orderBy("run")).items()])
    joined = rows.join(broadcast_if_small(runs), ["conv", "run"], "left")
    return joined.select(
        "conv",
        "block",
        (F.col("block") * WIDTH).alias("depth"),
        *[_xor([F.col(lane), F.col(f"run_{lane}")]).alias(lane) for lane in ("a", "b")],
        (F.col("bytes") + F.coalesce("run_bytes", F.lit(0))).alias("bytes"),
        *_TURNS,
    )


def beginnings(rows: DataFrame, measures: str) -> DataFrame:
    """All nodes: depth, a, b, the parent's numbers, bytes above the node, bytes of its last text, measures."""
    grouped = rows.sparkSession.sql(
        f"""SELECT depth AS start, a AS start_a, b AS start_b, bytes AS start_bytes, {", ".join(_TURNS)},
                   {WIDTH} - bit_count(grouping_id()) AS length, {measures}
            FROM {{rows}} GROUP BY depth, a, b, bytes, ROLLUP ({", ".join(_TURNS)})""",
        rows=rows,
    )
    last = F.element_at(F.array(*_TURNS), F.greatest("length", F.lit(1)))
    # A row's start is a node of the row before it; only the root has none.
    real = grouped.withColumn("last", F.when(F.col("length") > 0, last)).where("last IS NOT NULL OR start + length = 0")
    lane = {x: _xor([F.col(f"start_{x}"), *[F.col(t)[x] for t in _TURNS]]) for x in ("a", "b")}
    path = sum((F.coalesce(F.col(t)["bytes"], F.lit(0)) for t in _TURNS), F.col("start_bytes"))
    last_bytes = F.coalesce(F.col("last")["bytes"], F.lit(0))
    kept = [c for c in grouped.columns if c not in (*_TURNS, "start", "start_a", "start_b", "start_bytes", "length")]
    return real.select(
        (F.col("start") + F.col("length")).cast("long").alias("depth"),
        *[lane[x].alias(x) for x in lane],
        *[_xor([lane[x], F.col("last")[x]]).alias(f"parent_{x}") for x in lane],
        (path - last_bytes).alias("bytes_above"),
        *kept,
    )


def _children(nodes: DataFrame) -> DataFrame:
    """Number of children by node."""
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
    return below.agg(F.count(F.lit(1)).alias("n_children"))


def prefix_trie(rows: DataFrame) -> DataFrame:
    """One row per node of the trie of stored ``turn_rows``.

    Nodes carry depth and the numbers a and b; ``conv_id`` is the smallest member and
    ``saved_bytes`` what sharing saves in the subtree: for each node, the bytes of
    its last text once for every member but one.
    """
    first = stored(beginnings(rows, "min(conv) AS conv"), "trie-nodes")
    counted = first.join(_children(first), _NODE, "left")
    added = counted.groupBy("conv").agg(
        F.min_by("bytes_above", "depth").alias("shared"), F.max(F.col("n_children").isNull().cast("int")).alias("leaves")
    )
    # A conversation that adds no node shares all its bytes.
    ends = rows.groupBy("conv").agg(F.max(F.col("bytes") + sum((F.coalesce(F.col(t)["bytes"], F.lit(0)) for t in _TURNS), F.lit(0))).alias("all"))
    parts = ends.join(added, "conv", "left").select("conv", F.coalesce("shared", "all").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    nodes = stored(
        beginnings(
            rows.join(parts, "conv"),
            "min(conv) AS conv, count(*) AS n_convs, sum(leaves) AS n_leaves, sum(shared) AS shared, min_by(shared, conv) AS first_shared",
        ),
        "trie-sums",
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv.id").alias("parent_conv_id")
    )
    saved = F.col("shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("bytes_above")
    return (
        nodes.join(_children(nodes), _NODE, "left")
        .join(parents, ["depth", "parent_a", "parent_b"], "left")
        .select(
            F.col("conv.id").alias("conv_id"),
            *_NODE,
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.col("n_leaves").cast("long").alias("n_leaves"),
            saved.cast("long").alias("saved_bytes"),
        )
    )


def last_nodes(rows: DataFrame) -> DataFrame:
    """The node (depth, a, b) at which each conversation ends."""
    return rows.groupBy("conv").agg(
        F.max_by(
            F.struct(
                (F.col("depth") + sum((F.col(t).isNotNull().cast("long") for t in _TURNS), F.lit(0))).alias("depth"),
                *[_xor([F.col(x), *[F.col(t)[x] for t in _TURNS]]).alias(x) for x in ("a", "b")],
            ),
            "block",
        ).alias("end")
    ).select(F.col("conv.id").alias("conv_id"), "end.*")


def trie_digests(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """The trie of ``turns``, with a digest of the ids of the conversations that end at each node.

    ``conversations`` lists all ids, those without turns too.
    """
    rows = stored(turn_rows(conversations, turns), "trie-rows")
    ends = last_nodes(rows)
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    pieces = ends.groupBy(*_NODE, block).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = joined_sha256(pieces, _NODE, ["block"], "ids", ",")
    return prefix_trie(rows).join(digests, _NODE, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )
