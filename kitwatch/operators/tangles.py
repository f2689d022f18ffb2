"""Connected components of participants that share accounts and of kits that share devices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kitwatch.operators.attribution import get_holding_periods
from kitwatch.operators.frames import join_with_hash_key
from kitwatch.operators.graphs import clique_components, connected_components
from kitwatch.operators.loans import join_covering_loans
from kitwatch.operators.roster import nullify_empty_strings
from kitwatch.runtime import materialize
from kitwatch.schemas import DEVICE_KEY


def find_identity_groups(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each participant, pseudonymous link ID and token to its connected component.

    A group is ``ambiguous`` if its wearable data could belong to more than one participant.
    """
    link_node_sql = "'link:' || link_id AS a"
    token_edges = nullify_empty_strings(accounts).selectExpr(
        link_node_sql, "'token:' || token AS b"
    )
    participant_edges = nullify_empty_strings(links).selectExpr(
        link_node_sql, "'participant:' || participant_id AS b"
    )
    edges = token_edges.unionByName(participant_edges)
    nodes = materialize(
        edges.selectExpr("explode(array(a, b)) AS node")
        .dropna()
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "substring_index(node, ':', 1) AS kind",
            "substr(node, instr(node, ':') + 1) AS node",
            "coalesce(component, node) AS group_id",
        )
    )
    group_counts = nodes.groupBy("group_id").agg(
        expr("count_if(kind = 'participant') AS participants"),
        expr("count_if(kind = 'token') AS tokens"),
    )
    return join_with_hash_key(nodes, group_counts, ["group_id"]).selectExpr(
        *nodes.columns,
        "participants",
        "tokens",
        "tokens > 0 AND participants > 1 AS ambiguous",
    )


def find_loan_conflict_groups(loans: DataFrame, today: date) -> DataFrame:
    """Group kits that are transitively connected by double-booked devices.

    Two kits overlap on a device if and only if both hold it on the start date of one of their
    loans. The holders on each start date therefore form a clique, and these cliques cover every
    overlap.
    """
    holding_periods = materialize(get_holding_periods(loans, today))
    start_dates = holding_periods.selectExpr(*DEVICE_KEY, "sent_at AS start").distinct()
    memberships = join_covering_loans(
        start_dates, holding_periods, today, day="start"
    ).selectExpr(
        "struct(batch_name, participant_id) AS node",
        "struct(family, imei, start) AS clique",
    )
    conflict_cliques = memberships.groupBy("clique").count().filter("count > 1")
    return clique_components(
        join_with_hash_key(memberships, conflict_cliques, ["clique"], "left_semi")
    ).selectExpr(
        "node.*",
        "component.batch_name AS group_batch",
        "component.participant_id AS group_participant",
        "nodes AS group_kits",
        "hops",
    )
