"""Graph analysis of case transfers between support groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    size,
    stack,
    when,
)

from tallyforge.functions.arithmetic import as_double, percent, ratio
from tallyforge.functions.parsing import split_list
from tallyforge.operators.graph.centrality import betweenness
from tallyforge.operators.graph.communities import find_communities, modularity
from tallyforge.operators.graph.cooccurrence import cooccurrence
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_top_rank, top_rows
from tallyforge.operators.shaping import scalar_aggregate
from tallyforge.plans.contact.cases import (
    GROUP_HISTORY,
    has_route,
    is_promoter,
    read_cases,
)
from tallyforge.runtime import materialize

_COUNT_COLUMNS = ("cases", "detractors", "sla_failures")


def aggregate_routes(cases: DataFrame) -> DataFrame:
    """Return `stops` and the `cases`, `detractors` and `sla_failures` counts for each distinct route string.

    Most cases share a few routes, so aggregating first reduces the text to split and explode.
    """
    count_exprs = F.count("*"), count_if(~is_promoter()), count_if(col("sla") == 0)
    route_counts = (
        cases.where(has_route())
        .groupBy(GROUP_HISTORY)
        .agg(*(c.alias(name) for c, name in zip(count_exprs, _COUNT_COLUMNS)))
    )
    return route_counts.select(
        split_list(GROUP_HISTORY).alias("stops"), *_COUNT_COLUMNS
    )


def _route_steps(cases: DataFrame) -> DataFrame:
    """Aggregate visit counts by `source` and `following` group; `alone` flags single-group routes."""
    is_single_group = (size("stops") == 1).alias("alone")
    next_groups = F.slice("stops", 2, size("stops")).alias("following")
    pairs = inline(arrays_zip(col("stops").alias("source"), next_groups))
    visits = aggregate_routes(cases).select(*_COUNT_COLUMNS, is_single_group, pairs)
    return visits.groupBy("source", "following", "alone").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _aggregate_edges(steps: DataFrame) -> DataFrame:
    """Aggregate transfers by `source` and `target`. A single-group route counts as a self-loop."""
    target = when(col("alone"), col("source")).otherwise(col("following"))
    transfers = steps.withColumn("target", target).where(col("target").isNotNull())
    edge_counts = transfers.groupBy("source", "target").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return edge_counts.withColumnRenamed("cases", "weight")


def compute_edges(cases: DataFrame) -> DataFrame:
    """Compute the transfer graph edges for the given cases, with volume, detractor and SLA failure metrics."""
    problem_score = col("detractors") + col("sla_failures")
    metrics = {
        "detractor_rate": ratio("detractors", "weight"),
        "problem_score": problem_score,
    }
    return _aggregate_edges(_route_steps(cases)).withColumns(metrics)


def handover_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, detractors and SLA failures per edge, ranking the top ten by detractor rate."""
    edges = materialize(compute_edges(read_cases(spark, data_dir)))
    sort_order = [desc("detractor_rate"), desc("weight")]
    return with_top_rank(
        edges,
        "problem_rank",
        10,
        sort_order,
        ["source", "target"],
        among=col("weight") > 1,
    )


def busiest_links(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the edges with the most transfers, which would benefit most from direct routing."""
    edges = _aggregate_edges(_route_steps(read_cases(spark, data_dir))).select(
        "source", "target", "weight"
    )
    return top_rows(edges, count, [desc("weight"), "source", "target"])


def group_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit counts, degree and betweenness per group, ranking the five most likely bottlenecks."""
    sort_order = [F.round("betweenness", 4).desc(), desc("detractor_visits")]
    centrality = materialize(compute_centrality(read_cases(spark, data_dir)))
    return with_top_rank(centrality, "top_rank", 5, sort_order, ["group_name"])


def compute_centrality(cases: DataFrame) -> DataFrame:
    """Compute visit counts, degree and betweenness centrality per group for the given cases."""
    steps = materialize(_route_steps(cases))
    edges = materialize(_aggregate_edges(steps))
    groups = steps.groupBy(col("source").alias("node")).agg(
        F.sum("cases").alias("visits"), F.sum("detractors").alias("detractor_visits")
    )
    endpoints = edges.select(explode(array("source", "target")).alias("node"))
    node_count = as_double(F.count("*"))
    return (
        groups.join(endpoints.groupBy("node").agg(F.count("*").alias("degree")), "node")
        .join(betweenness(edges), "node", "left")
        .withColumn(
            "betweenness",
            ratio(
                "betweenness",
                scalar_aggregate(groups, (node_count - 1) * (node_count - 2)),
                0,
            ),
        )
        .withColumnRenamed("node", "group_name")
    )


def critical_paths(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the end-to-end routes with the highest detractor rate, among those with more than one case."""
    return compute_critical_paths(read_cases(spark, data_dir), count)


def compute_critical_paths(cases: DataFrame, count: int = 5) -> DataFrame:
    """Compute `critical_paths` for the given cases."""
    paths = (
        aggregate_routes(cases)
        .groupBy(array_join("stops", ",").alias("path"))
        .agg(F.sum("cases").alias("cases"), F.sum("detractors").alias("detractors"))
        .where(col("cases") > 1)
        .withColumn("detractor_pct", percent("detractors", "cases"))
    )
    top_paths = top_rows(paths, count, [desc("detractor_pct"), desc("cases"), "path"])
    return top_paths.select("path", "position", "cases", "detractors", "detractor_pct")


def group_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-case co-occurrences per unordered group pair, with each group's total weight across all pairs."""
    pairs = cooccurrence(read_cases(spark, data_dir), "stops").toDF(
        "group_a", "group_b", "cases", "weight"
    )
    pairs = materialize(pairs)
    endpoints = pairs.select(
        explode(array("group_a", "group_b")).alias("group"), "weight"
    )
    totals = materialize(endpoints.groupBy("group").agg(F.sum("weight")))
    with_total_a = lookup_join(
        pairs, totals.toDF("group_a", "total_a"), "group_a", spread_by="group_b"
    )
    with_totals = lookup_join(
        with_total_a, totals.toDF("group_b", "total_b"), "group_b", spread_by="group_a"
    )
    return with_totals.select(*pairs.columns, "total_a", "total_b")


def group_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the transfer graph, labelling each with the group name that sorts first."""
    steps = materialize(_route_steps(read_cases(spark, data_dir)))
    symmetric_pairs = stack(lit(2), "source", "following", "following", "source").alias(
        "node", "other"
    )
    transfers = steps.where(col("source") != col("following")).select(
        symmetric_pairs, "cases"
    )
    edges = materialize(
        transfers.groupBy("node", "other").agg(F.sum("cases").alias("weight"))
    )
    memberships = find_communities(edges)
    community_labels = materialize(
        memberships.groupBy("community").agg(F.min("node").alias("first_member"))
    )
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    connected_nodes = lookup_join(
        memberships, community_labels, "community", "node"
    ).join(strengths, "node")
    groups = steps.select(col("source").alias("node")).distinct()
    return groups.join(connected_nodes, "node", "left").select(
        col("node").alias("group_name"),
        coalesce("first_member", "node").alias("community"),
        coalesce("strength", lit(0)).alias("strength"),
        lit(modularity(edges, memberships)).alias("modularity"),
    )
