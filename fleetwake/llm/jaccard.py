"""An exact self-join on the Jaccard similarity of word shingles, as a join in a metric space.

1. Copies collapse into one *node*. A node with too few marks that another shares is linked with nothing.
2. Each other node becomes a *member* of the Voronoi region of the nearest pivot that its marks lead to.
3. A node is replicated, as a *visitor*, into each neighbouring region whose window it lies in: by the triangle
   inequality it can be linked with a member only if their distances to the pivot differ by at most the radius.
4. Members within half the radius of their pivot are the region's *core*, and are all linked without comparing.
   The rest is joined in tiles of bounded size, each of which is divided by further pivots, recursively.

Every pair is met in exactly one region. Pairs never leave a task: it returns counts and a spanning forest.
"""

from __future__ import annotations

from fractions import Fraction
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    when,
)

from fleetwake.llm.components import connected_components
from fleetwake.llm.rare_shingles import (
    compute_frequency_ranks,
    select_prefix_shingles,
    min_prefix_overlap,
    min_candidate_size,
)
from fleetwake.llm.shingles import EPSILON, ShingleSpace
from fleetwake.llm.steps import chunked_udf, settle
from fleetwake.llm.texts import (
    WORD_PATTERN,
    keyed_texts,
    text_key,
    sanitize_text,
    unused_column_name,
    join_text_results,
)
from fleetwake.operators.frames import sum_or_zero, union_all
from fleetwake.session import get_shuffle_partitions
from fleetwake.sources.scratch import release

_PIVOTS_PER_NODE = 3
_MAX_PIVOT_DISTANCE = 0.5
# In a tile, the rows of the comparison matrix make a set take as much room as this many further shingles.
_SHINGLES_PER_SET = 1000
_MIN_TILE_SIZE = 150_000


def _build_nodes(docs: DataFrame, space: ShingleSpace, cell_bits: int) -> DataFrame:
    """Each distinct text's ``node`` number and ``key``, its ``copies`` and their ``first_id``, and its marks."""
    ranks = docs.sparkSession.sparkContext.broadcast(
        compute_frequency_ranks(keyed_texts(docs), space, cell_bits)
    )
    layout = "size bigint, marks array<bigint>, commonness double"
    marked = chunked_udf(
        lambda texts: select_prefix_shingles(texts, space, ranks.value), layout
    )
    rows = docs.select(
        "doc_id", text_key().alias("key"), marked(sanitize_text()).alias("set")
    )
    nodes = rows.groupBy("key").agg(
        *map(expr, ["min(doc_id) first_id", "count(*) copies", "first(set) set"])
    )
    return settle(
        nodes.select("*", "set.*", monotonically_increasing_id().alias("node")).drop(
            "set"
        )
    )


def _filter_candidate_nodes(
    nodes: DataFrame, docs: DataFrame, space: ShingleSpace
) -> DataFrame:
    """The nodes that may have a link, with their ``text`` and only those ``marks`` that are shared."""
    postings = nodes.select("node", explode("marks").alias("mark"))
    shared = settle(postings.groupBy("mark").count().filter("count > 1").select("mark"))
    kept = (
        postings.join(shared, "mark", "left_semi")
        .groupBy("node")
        .agg(collect_list("mark").alias("marks"))
    )
    enough = F.size("marks") >= min_prefix_overlap(col("size"), space)
    hopeful = settle(nodes.drop("first_id", "marks").join(kept, "node").filter(enough))
    points = settle(
        hopeful.join(keyed_texts(docs).dropDuplicates(["key"]), "key").drop("key")
    )
    release(shared, hopeful)
    return points


def _with_pivot_distance(
    pairs: DataFrame, points: DataFrame, space: ShingleSpace
) -> DataFrame:
    """Add the ``distance`` between each row's ``node`` and ``pivot``."""
    texts = points.select("node", "text")
    both = pairs.join(texts, "node").join(texts.toDF("pivot", "pivot_text"), "pivot")
    # Marked as not deterministic, the distance is not computed once more for a filter on it.
    distance = chunked_udf(space.distances, "double").asNondeterministic()
    return both.select(*pairs.columns, distance("text", "pivot_text").alias("distance"))


def _assign_to_pivots(points: DataFrame, space: ShingleSpace) -> DataFrame:
    """Each point with its nearest ``pivot`` and the ``distance`` to it. A point far from all is its own pivot.

    The most common holder of a mark, among the sets of about one size, is a pivot for the others. A point looks at
    the pivots of its most crowded marks, so a large group of near copies gathers around its centre, mostly as core.
    """
    postings = points.selectExpr(
        "node", "commonness", "floor(log(1.5, size)) AS scale", "explode(marks) AS mark"
    )
    leading = ["count(*) AS crowd", "max_by(node, (commonness, -node)) AS pivot"]
    leaders = settle(postings.groupBy("mark", "scale").agg(*map(expr, leading)))
    offers = postings.join(leaders, ["mark", "scale"]).groupBy("node")
    offers = offers.agg(
        expr(
            "sort_array(collect_set(struct(crowd, -pivot AS order, pivot)), false) AS offers"
        )
    )
    crowded = "array_distinct(filter(offers, offer -> 2 * offer.crowd > offers[0].crowd).pivot)"
    named = offers.selectExpr(
        "node", f"slice({crowded}, 1, {_PIVOTS_PER_NODE}) AS pivots"
    )
    named = named.filter("NOT array_contains(pivots, node)").selectExpr(
        "node", "explode(pivots) AS pivot"
    )
    near = _with_pivot_distance(named, points, space).filter(
        col("distance") <= _MAX_PIVOT_DISTANCE
    )
    nearest = near.groupBy("node").agg(
        F.min(struct("distance", "pivot")).alias("nearest")
    )
    home = {
        "pivot": coalesce("nearest.pivot", "node"),
        "distance": coalesce("nearest.distance", lit(0.0)),
    }
    members = settle(
        points.drop("text")
        .join(nearest, "node", "left")
        .withColumns(home)
        .drop("nearest")
    )
    release(leaders)
    return members


def _replicate_boundary_points(
    members: DataFrame, regions: DataFrame, points: DataFrame, space: ShingleSpace
) -> DataFrame:
    """The members that lie in the window of an earlier region than their own, once for each, with its ``pivot``.

    Regions are in the order of their ``first`` nodes. That of a large one tends to be low, so its members stay home.
    """
    # Each join on the pivot is followed by a shuffle, without which a large region could not be split in it.
    ordered = members.join(regions.select("pivot", "first"), "pivot").hint("rebalance")
    postings = ordered.withColumn("mark", explode("marks"))
    index = postings.groupBy("mark", "pivot", "first")
    index = index.agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    size = col("size")
    not_too_large = min_candidate_size(size, space) <= col("largest")
    sizes_fit = not_too_large & (min_candidate_size(col("smallest"), space) <= size)
    contacts = postings.selectExpr(
        "node", "size", "copies", "mark", "first AS home"
    ).join(index, "mark")
    contacts = contacts.filter((col("first") < col("home")) & sizes_fit)
    contacts = contacts.groupBy("node", "size", "copies", "pivot").count()
    neighbours = contacts.filter(col("count") >= min_prefix_overlap(size, space)).drop(
        "count"
    )
    reach = space.radius + EPSILON
    in_window = col("distance").between(col("nearest") - reach, col("farthest") + reach)
    placed = (
        _with_pivot_distance(neighbours, points, space)
        .hint("rebalance")
        .join(regions, "pivot")
    )
    return settle(placed.filter(in_window).select(*neighbours.columns))


def _join_in_tiles(
    entries: DataFrame, points: DataFrame, space: ShingleSpace, tile_shingles: int
) -> DataFrame:
    """Compare, per ``pivot``, the rows that are ``is_member`` with those that are not ``is_core``.

    A large region is cut into a tile for every task, and into more if these would exceed ``tile_shingles`` a side.
    """
    tasks = get_shuffle_partitions(entries.sparkSession)

    def blocks(side: Column) -> Column:
        load = sum_or_zero(when(side, col("size") + _SHINGLES_PER_SET))
        return greatest(
            ceil(load / tile_shingles),
            least(ceil(load / _MIN_TILE_SIZE), lit(isqrt(tasks))),
        )

    high = blocks(col("is_member"))
    wide = blocks(~col("is_core"))
    grids = entries.groupBy("pivot").agg(high.alias("high"), wide.alias("wide"))
    grids = settle(grids.filter("wide > 0"))
    placed = entries.join(grids, "pivot").join(points.select("node", "text"), "node")
    placed = placed.selectExpr(
        "*", "pmod(xxhash64(node), high) AS y", "pmod(xxhash64(node), wide) AS x"
    )
    row = "if(is_member, sequence(y * wide, y * wide + wide - 1), array())"
    column = "if(is_core, array(), sequence(x, high * wide - 1, wide))"
    tiled = placed.withColumn(
        "tile", expr(f"explode(array_union({row}, {column}))")
    ).selectExpr(
        *("pivot", "tile", "node", "copies", "text"),
        "is_member AND tile DIV wide = y AS is_left",
        "NOT is_core AND tile % wide = x AS is_right",
        "is_member AND NOT is_core AS is_rim",
    )
    dealt = tiled.withColumn(
        "task", expr(f"int(pmod(hash(pivot) + tile, {tasks}))")
    ).repartitionById(tasks, "task")
    tiles = dealt.groupBy("task", "pivot", "tile")
    linked = settle(
        tiles.applyInArrow(
            lambda tile: space.join_tile(tile), "node bigint, root bigint, links bigint"
        )
    )
    release(grids)
    return linked


def _find_similarity_links(
    points: DataFrame, space: ShingleSpace, tile_shingles: int
) -> DataFrame:
    """Rows that each connect a ``node`` with a ``root`` and count some of the documents that it ``links`` with."""
    placed = _assign_to_pivots(points, space)
    members = placed.withColumn(
        "is_core", col("distance") <= space.radius / 2 - EPSILON
    )
    extent = [
        "min(distance) nearest",
        "max(distance) farthest",
        "sum(if(is_core, copies, 0)) core_copies",
    ]
    regions = settle(
        members.groupBy("pivot").agg(F.min("node").alias("first"), *map(expr, extent))
    )
    visitors = _replicate_boundary_points(members, regions, points, space)
    entries = [
        members.selectExpr("*", "true is_member"),
        visitors.selectExpr("*", "false is_member", "false is_core"),
    ]
    compared = _join_in_tiles(union_all(entries), points, space, tile_shingles)
    cores = members.filter("is_core").join(regions, "pivot")
    cores = cores.selectExpr("node", "pivot AS root", "core_copies - copies AS links")
    links = settle(compared.unionByName(cores))
    release(placed, regions, visitors, compared)
    return links


def _compute_similarity_classes(
    docs: DataFrame, width: int, similarity: float, tile_shingles: int, cell_bits: int
) -> DataFrame:
    """Per ``key`` the ``size`` of its set, its ``links``, and the ``first`` document of its class by id and key."""
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the similarity must be above 0 and at most 1"
        )
    space = ShingleSpace(width, Fraction(similarity).limit_denominator(10**6))
    nodes = _build_nodes(docs, space, cell_bits)
    points = _filter_candidate_nodes(nodes, docs, space)
    links = _find_similarity_links(points, space, tile_shingles)
    labels = connected_components(links.selectExpr("node AS source", "root AS target"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (
        nodes.join(labels, "node", "left")
        .join(counts, "node", "left")
        .selectExpr(
            *("key", "size", "coalesce(component, node) AS component"),
            "if(size > 0, coalesce(links, 0) + copies - 1, 0) AS links",
            "struct(first_id IS NULL AS lacks_id, first_id AS doc_id, key) AS first",
        )
    )
    labelled = settle(labelled)
    firsts = settle(labelled.groupBy("component").agg(F.min("first").alias("first")))
    classes = settle(labelled.drop("first").join(firsts, "component").drop("component"))
    release(nodes, points, links, labels, labelled, firsts)
    return classes


def with_similarity_class(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = 1_000_000,
    cell_bits: int = 22,
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles have a Jaccard ``similarity`` or more.

    Words lie between ASCII white space, with A-Z lower-cased. A text of fewer words is one shingle. A null text or
    one without words is linked with nothing. Every row is a document, so repeated rows are linked. Adds:

    - ``n_shingles``: the size of the set.
    - ``component_id``: the smallest non-null ``doc_id`` that links lead to, the row's own included.
    - ``n_links``: the number of other rows that it is linked with.

    ``tile_shingles`` bounds each side of what one task compares. ``cell_bits`` sizes the broadcast table of shingle
    counts, at two bytes a cell; more cells mean fewer chance neighbours. Neither changes the result.
    """
    joined, found = join_text_results(
        docs,
        _compute_similarity_classes(docs, width, similarity, tile_shingles, cell_bits),
    )
    size = col(found)["size"]
    component = when(size > 0, col(found)["first"]["doc_id"]).otherwise(col("doc_id"))
    columns = {
        "n_shingles": size,
        "component_id": component,
        "n_links": col(found)["links"],
    }
    return joined.withColumns(columns).drop(found)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = 1_000_000,
    cell_bits: int = 22,
) -> DataFrame:
    """One row, unchanged, of each class of :func:`with_similarity_class`: the one with the smallest id.

    Null ids come last, and ties are broken by the rows' content. All rows without words stay.
    """
    classes = _compute_similarity_classes(
        docs, width, similarity, tile_shingles, cell_bits
    )
    key = unused_column_name(docs, "key")
    nth = unused_column_name(docs, "nth")
    has_words = sanitize_text().rlike(WORD_PATTERN)
    details = to_json(
        struct(*[docs[f"`{name}`"] for name in docs.drop("text").columns])
    )
    # Ranking is begun on the map side, so only one row of a group of copies leaves each task.
    among_copies = row_number().over(
        Window.partitionBy(key).orderBy(asc_nulls_last("doc_id"), details)
    )
    ranked = (
        docs.filter(has_words)
        .withColumn(key, text_key())
        .withColumn(nth, among_copies)
        .filter(f"{nth} = 1")
    )
    kept = ranked.join(
        classes.filter("key != first.key").select(col("key").alias(key)),
        key,
        "left_anti",
    )
    return kept.drop(key, nth).union(docs.filter(~has_words))
