"""Dependency graphs: dependents, creation order, blockers and cycles.

The graphs are ``edges(child, parent)`` DataFrames (``child`` reads or
references ``parent``) over any lineage export, here a catalog snapshot.
Both reachability and ordering pass messages along the edges.  Every node also
has an edge to itself, which carries its own state on, so a step is one join and
one aggregation of the same rows, and several steps make one plan that grows by as much each time.
A checkpoint after ``HOPS`` steps keeps what is still needed.  Every loop is
keyed by a ``group`` column (a request batch), so all batches advance together
in the same jobs.  Cycles end the loops: nothing is reached twice, and a node on
or after a cycle is never ready.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardshift.functions.ranking import positions
from shardshift.session import checkpoint

#: Steps along the edges between two checkpoints.
HOPS = 8

#: Levels after which sort keys, which grow by an entry a level, are replaced by ranks.
RANKED_LEVELS = 16


def view_edges(view_deps: DataFrame) -> DataFrame:
    """Distinct normal dependencies ``child -> parent`` without self edges, to be joined by shuffles."""
    return (view_deps.filter((F.col("dep_type") == "n") & (F.col("view_id") != F.col("ref_id")))
            .select(F.col("view_id").alias("child"), F.col("ref_id").alias("parent")).distinct().hint("merge"))


def fk_edges(fk_constraints: DataFrame) -> DataFrame:
    """Foreign-key edges ``child -> parent`` without self references, to be joined by shuffles."""
    return (fk_constraints.filter(F.col("child_id") != F.col("parent_id"))
            .select(F.col("child_id").alias("child"), F.col("parent_id").alias("parent")).distinct().hint("merge"))


def _is_empty(df: DataFrame) -> bool:
    return df.isEmpty()


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dependents(seeds: DataFrame, edges: DataFrame, through: DataFrame) -> DataFrame:
    """Objects reaching a seed through ``through`` objects only, each once per group.

    ``seeds(group, id)``; ``through(id)`` lists the objects a chain may pass
    (views).  Returns ``(group, id, step)`` with the fewest edges to a seed.
    Each checkpoint holds only what its ``HOPS`` steps newly reached, and the
    next steps start from the farthest of it.
    """
    ways = edges.join(through.select(F.col("id").alias("child")), "child", "left_semi").select("parent", "child", F.lit(1).alias("length")).distinct()
    nodes = ways.select("parent").union(ways.select("child")).union(seeds.select("id")).distinct()
    links = checkpoint(ways.union(nodes.select("parent", "parent", F.lit(0))))
    reached = seeds.select("group", "id", F.lit(0).alias("step")).distinct()
    found: list[DataFrame] = []
    for last in count(HOPS, HOPS):
        for _ in range(HOPS):
            reached = (reached.join(links, F.col("id") == F.col("parent"))
                       .groupBy("group", F.col("child").alias("id")).agg(F.min(F.col("step") + F.col("length")).alias("step")))
        if found:
            reached = reached.join(_union(found).select("group", "id"), ["group", "id"], "left_anti")
        found.append(checkpoint(reached))
        reached = found[-1].filter(F.col("step") == last)
        if _is_empty(reached):
            break
    # a seed is a dependent only where a way leads back to it
    every = _union(found)
    back = (every.join(links.filter("length > 0"), F.col("id") == F.col("parent")).select("group", F.col("child").alias("id"), F.col("step") + 1)
            .join(seeds.select("group", "id").distinct(), ["group", "id"], "left_semi").toDF("group", "id", "step"))
    return every.filter("step > 0").union(back.groupBy("group", "id").agg(F.min("step").alias("step")))


def parents_within(members: DataFrame, edges: DataFrame) -> DataFrame:
    """``(group, id, depends_on)``: ascending parents of each member that are members too."""
    m = members.select("group", "id")
    p = members.select(F.col("group").alias("_g"), F.col("id").alias("_p"))
    own = m.join(edges, m.id == edges.child).select("group", "id", "parent")
    inside = own.join(p, (own.group == p._g) & (own.parent == p._p), "left_semi")
    lists = inside.groupBy("group", "id").agg(F.sort_array(F.collect_set("parent")).alias("depends_on"))
    out = m.join(lists, ["group", "id"], "left")
    return out.select("group", "id", F.coalesce("depends_on", F.array().cast("array<bigint>")).alias("depends_on"))


def dependency_order(nodes: DataFrame, parent_edges: DataFrame) -> DataFrame:
    """Creation order, parents first: ``(group, id, level, create_pos, drop_pos)``.

    ``nodes(group, id)``; ``parent_edges(group, child, parent)`` between nodes
    of the same group.  ``level`` is 0 without parents, else one more than the
    greatest parent level.  Nodes are positioned by (level, greatest parent
    position, id); a node on or after a cycle gets NULL level and positions.

    A step places the nodes whose parents are all placed, and sends their sort
    keys to their children.  A key is the best parent's key followed by the
    node's id, so keys of one level have equal length, and ordering by (level,
    key) equals the order above.  Every ``RANKED_LEVELS`` levels the last level's
    keys become its positions.  A checkpoint keeps the last level and what is
    still unplaced.
    """
    nodes = nodes.select("group", "id").distinct()
    edges = parent_edges.select("group", "parent", "child").distinct()
    for end in ("child", "parent"):
        edges = edges.join(nodes.select("group", F.col("id").alias(end)), ["group", end], "left_semi")
    edges = edges.select("group", "parent", "child", F.lit(False).alias("itself"))
    links = checkpoint(edges.union(nodes.select("group", "id", "id", F.lit(True))))
    waits = links.groupBy("group", F.col("child").alias("id")).agg(F.count_if(~F.col("itself")).alias("missing"))
    first = F.col("missing") == 0
    state = waits.withColumns({"level": F.when(first, 0), "key": F.when(first, F.array(F.col("id").cast("bigint")))})
    placed: list[DataFrame] = []
    for last in count(HOPS, HOPS):
        for level in range(last - HOPS + 1, last + 1):
            state = _next_level(state, links, level)
        state = checkpoint(state)
        placed.append(state.filter(F.col("level") > (last - HOPS if placed else -1)).select("group", "id", "level", "key"))
        newest = state.filter(F.col("level") == last)
        if _is_empty(newest):
            break
        if last % RANKED_LEVELS == 0:
            ranks = positions(newest, ["group"], ["key"], name="rank")
            newest = ranks.select("group", "id", "missing", "level", F.array(F.col("rank").cast("bigint")).alias("key"))
        state = newest.union(state.filter("level is null"))
    order = positions(_union(placed), ["group"], ["level", "key"], name="create_pos")
    counts = order.groupBy("group").agg(F.count(F.lit(1)).alias("_n"))
    out = nodes.join(order, ["group", "id"], "left").join(counts, "group", "left")
    return out.select("group", "id", F.col("level").cast("int"), F.col("create_pos").cast("int"),
                      (F.col("_n") + 1 - F.col("create_pos")).cast("int").alias("drop_pos"))


def _next_level(state: DataFrame, links: DataFrame, level: int) -> DataFrame:
    """``state (group, id, missing, level, key)`` once the nodes that wait for no parent any more are placed."""
    own = F.col("itself")
    sent = (state.withColumnRenamed("id", "parent").join(links, ["group", "parent"]).filter(own | (F.col("level") == level - 1))
            .groupBy("group", F.col("child").alias("id")).agg(
                F.sum(F.when(own, F.col("missing")).otherwise(-1)).alias("missing"), F.max(F.when(own, F.col("level"))).alias("level"),
                F.max(F.when(own, F.col("key"))).alias("key"), F.max(F.when(~own, F.col("key"))).alias("best")))
    ready = F.col("level").isNull() & (F.col("missing") == 0)
    return sent.select("group", "id", "missing", F.when(ready, level).otherwise(F.col("level")).alias("level"),
                       F.when(ready, F.concat("best", F.array(F.col("id").cast("bigint")))).otherwise(F.col("key")).alias("key"))


def reach_counts(roots: DataFrame, edges: DataFrame, through: DataFrame) -> DataFrame:
    """Per root: how many ``through`` objects reach it, and the greatest fewest-edge distance."""
    reached = dependents(roots.select(F.col("id").alias("group"), "id"), edges, through)
    per = reached.groupBy(F.col("group").alias("id")).agg(
        F.count(F.lit(1)).cast("long").alias("views"), F.max("step").cast("int").alias("depth"))
    out = roots.select("id").join(per, "id", "left")
    return out.select(F.col("id"), F.coalesce("views", F.lit(0)).cast("long").alias("views"),
                      F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))


def dangling(view_deps: DataFrame, relations: DataFrame) -> DataFrame:
    """Dependency pairs naming an object missing from the catalog."""
    ids = relations.select(F.col("rel_id").alias("_id")).distinct()
    pairs = view_deps.groupBy("view_id", "ref_id").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    v = ids.select(F.col("_id").alias("_v"), F.lit(True).alias("_vok"))
    r = ids.select(F.col("_id").alias("_r"), F.lit(True).alias("_rok"))
    out = pairs.join(v, pairs.view_id == v._v, "left").join(r, pairs.ref_id == r._r, "left")
    vm = F.col("_vok").isNull()
    rm = F.col("_rok").isNull()
    missing = F.when(vm & rm, F.lit("both")).when(vm, F.lit("view")).when(rm, F.lit("ref"))
    return out.filter(vm | rm).select("view_id", "ref_id", missing.alias("missing"), "rows")
