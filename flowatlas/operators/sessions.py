"""Check dialect A mappings against the sessions that run them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, expr

from flowatlas.functions.arrays import compound_key, distinct_names, for_each, group_by
from flowatlas.nested import MAPPING_KEY
from flowatlas.operators.versions import current_mappings

_STATUS_SQL = """
    CASE WHEN workflow IS NULL THEN 'no_workflow'
         WHEN session IS NULL THEN 'no_session'
         WHEN own IS NULL THEN 'no_extension'
         WHEN size(own) = 0 THEN 'no_connection'
         WHEN size(own) > 1 THEN 'ambiguous'
         ELSE 'ok' END"""


def check_sessions(scanned_a: DataFrame, workflow_sessions: DataFrame) -> DataFrame:
    """Check that each current mapping's sessions assign exactly one connection to each source qualifier and target.

    ``foreign_connections`` counts connections assigned to the same instance name only by other sessions in the workflow;
    the Source and Target reports also list these. Each instance looks up four keys in a single join, which avoids
    replicating a heavily shared workflow for every mapping that uses it.
    """
    instance_names_sql = "filter(instances, i -> i.type = 'TARGET' OR contains(i.transformation_type, 'Source Qualifier')).name"
    instances = current_mappings(
        scanned_a, "workflow_id", f"{distinct_names(instance_names_sql)} AS names"
    )
    lookup_keys = _lookup_keys_sql("mapping_name", "instance_name")
    instance_keys = instances.selectExpr(
        *MAPPING_KEY, "workflow_id", "explode(names) AS instance_name"
    ).selectExpr(
        "*", f"posexplode(array({', '.join(lookup_keys.values())})) AS (question, key)"
    )
    joined = instance_keys.join(
        _group_connections_by_key(workflow_sessions), ["workflow_id", "key"], "left"
    )
    pivot_exprs = [
        f"max(if(question = {index}, values, NULL)) AS {name}"
        for index, name in enumerate(lookup_keys)
    ]
    return (
        joined.groupBy(*MAPPING_KEY, "instance_name")
        .agg(*map(expr, pivot_exprs))
        .selectExpr(
            *MAPPING_KEY,
            "instance_name",
            f"{_STATUS_SQL} AS status",
            "coalesce(array_join(own, ','), '') AS connection_names",
            "coalesce(array_size(anywhere), 0L) - coalesce(array_size(own), 0L) AS foreign_connections",
        )
    )


def _lookup_keys_sql(mapping_name: str, instance_name: str) -> dict[str, str]:
    """Build SQL lookup keys for a workflow, a mapping's sessions, and an instance in those sessions or in any session."""
    return {
        "workflow": "'workflow'",
        "session": compound_key("'session'", mapping_name),
        "own": compound_key("'own'", mapping_name, instance_name),
        "anywhere": compound_key("'anywhere'", instance_name),
    }


def _group_connections_by_key(workflow_sessions: DataFrame) -> DataFrame:
    """Return one row per workflow and lookup ``key``, with an instance's distinct connections in ``values``."""
    lookup_keys = _lookup_keys_sql("s.mapping_name", "e.object_name")
    connection_sql = "if(e.connection_name = '', NULL, e.connection_name)"
    entry_exprs = [
        f"array(struct({lookup_keys['workflow']} AS subject, NULL AS name))",
        for_each(
            f"struct({lookup_keys['session']} AS subject, NULL AS name)", s="sessions"
        ),
        for_each(
            f"struct(subject AS subject, {connection_sql} AS name)",
            s="sessions",
            e="s.extensions",
            subject=f"array({lookup_keys['own']}, {lookup_keys['anywhere']})",
        ),
    ]
    grouped_sql = group_by(f"concat({', '.join(entry_exprs)})", "subject", value="name")
    connections_by_key = workflow_sessions.selectExpr(
        "workflow_id", f"inline({grouped_sql})"
    )
    return connections_by_key.withColumn("values", array_compact("values"))
