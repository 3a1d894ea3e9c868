"""Graph algorithms: connected components and successor chain resolution.

Both run until convergence, with no iteration limit. The number of iterations is logarithmic in
the length of the longest chain.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.joins import large_join, splittable_join, with_group_aggregates
from lotline.scratch import checkpoint, spool


def find_connected_groups(memberships: DataFrame) -> DataFrame:
    """Find the connected components of members linked by shared keys.

    `memberships` has the columns `member` and `key`, of any orderable types; null keys create no
    edges. Returns one row per member with `group`, the smallest member of its component.

    Each member is linked only to the smallest member of its key (the anchor), so a hot key
    produces one edge per member instead of one per pair.
    """
    memberships = checkpoint(memberships.select("member", "key"))
    keyed = memberships.filter(F.col("key").isNotNull())
    anchors = (
        keyed.groupBy("key")
        .agg(F.min("member").alias("other"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    edges = large_join(keyed, anchors, ["key"]).select(
        F.col("member").alias("node"), "other"
    )
    components = with_group_aggregates(
        _label_components(edges), ["component"], group=F.min("node")
    )
    return (
        memberships.select("member")
        .distinct()
        .join(
            components.select(F.col("node").alias("member"), "group"), "member", "left"
        )
        .withColumn("group", F.coalesce("group", "member"))
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each node in `edges` with its connected component, using randomised contraction.

    Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
    iteration merges every node into the first node of its neighbourhood in a pseudo-random order,
    shrinking the graph by a constant factor. The mappings are then composed, smallest first.
    """
    mappings = []
    edges, edge_count = spool(_deduplicate_edges(edges))
    for iteration in count():
        mappings.append(checkpoint(_select_merge_targets(edges, iteration)))
        edges, edge_count = spool(
            _deduplicate_edges(_contract_edges(edges, mappings[-1]))
        )
        if not edge_count:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("onward")
        )
        labels = splittable_join(mapping, parent_labels, ["component"], "left").select(
            "node", F.coalesce("onward", "component").alias("component")
        )
    return checkpoint(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ("node", "other")
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
        )
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node in `edges` to the `component` it merges into: itself or a neighbour."""

    def build_sort_key(endpoint: str) -> Column:
        # Each ordering is used for two iterations, which a star needs to contract fully. The first
        # is the natural ordering, in which anchors sort first.
        priority = (
            F.xxhash64(endpoint, F.lit(iteration // 2)) if iteration >= 2 else F.lit(0)
        )
        return F.struct(priority.alias("priority"), F.col(endpoint).alias("node"))

    return (
        edges.select(
            F.explode(F.array("node", "other")).alias("end"),
            F.least(build_sort_key("node"), build_sort_key("other")).alias("first"),
        )
        .groupBy(F.col("end").alias("node"))
        .agg(F.min("first")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets."""
    for endpoint in ("node", "other"):
        joined = splittable_join(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Resolve each node to the end of its successor chain, using pointer doubling.

    `successors` has one row per `node` with its `successor`. A chain ends at a node that has no row
    or is its own successor. Returns `node`, `end` and `hops`; the last two are null if the chain
    leads into a cycle.
    """
    successors = checkpoint(successors)
    is_non_terminal = F.col("node") != F.col("successor")
    edges = successors.filter(is_non_terminal)
    non_terminals = edges.select(
        F.col("node").alias("successor"), F.lit(True).alias("continues")
    )
    paths, _ = spool(
        splittable_join(edges, non_terminals, ["successor"], "left").select(
            "node",
            F.col("successor").alias("end"),
            F.lit(1).cast("long").alias("hops"),
            F.col("continues").isNull().alias("arrived"),
        )
    )

    # Each doubling resolves at least one node of any unresolved acyclic chain, so only cycles
    # remain once an iteration makes no progress.
    unresolved_count = paths.filter(~F.col("arrived")).count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        paths, _ = spool(_double_pointers(paths))
        unresolved_count, previous_count = (
            paths.filter(~F.col("arrived")).count(),
            unresolved_count,
        )

    is_resolved = F.col("arrived")
    return paths.select(
        "node",
        *(F.when(is_resolved, F.col(name)).alias(name) for name in ("end", "hops"))
    ).union(successors.filter(~is_non_terminal).select("node", "successor", F.lit(0)))


def _double_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current end node."""
    next_paths = paths.select("node", F.struct("end", "hops", "arrived")).toDF(
        "end", "on"
    )
    extended = splittable_join(
        paths.filter(~F.col("arrived")), next_paths, ["end"]
    ).select(
        "node", "on.end", (F.col("hops") + F.col("on.hops")).alias("hops"), "on.arrived"
    )
    return paths.filter("arrived").unionByName(extended)
