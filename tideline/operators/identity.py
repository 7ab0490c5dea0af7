"""Which device, user and tracking ids belong to one person.

Ids that stand in one event belong together, and so does everything that is linked through
them over any number of events. Each event's ids are tied to the first of them, so a device
that thousands of users share gives one edge for each of them, not one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.graph import connected_components
from tideline.workspace import workspace_root

#: Kinds of ids and their columns in the clean table.
ID_COLUMNS = {"device": "id_device", "user": "id_user", "amplitude": "id_amplitude"}


def person_identity(events: DataFrame) -> DataFrame:
    """One row for each id: its kind, its person and how many ids that person has.

    `events` has the columns of `ID_COLUMNS`. Ids are compared as exact text and kinds are kept
    apart. A person is named after the smallest `<kind>:<id>` of its ids. NULL links nothing, and an id
    that is always alone is a person of its own. The distinct combinations of ids are written to
    the shared checkpoint folder, so events are read once.
    """
    workspace_root(events.sparkSession)  # names a checkpoint folder where the session has none
    ids = F.array_compact(F.array(*[F.concat(F.lit(f"{kind}:"), c) for kind, c in ID_COLUMNS.items()]))
    together = events.select(ids.alias("ids")).distinct().checkpoint()
    ties = together.select(F.get("ids", F.lit(0)).alias("a"), F.explode("ids").alias("b"))
    persons = connected_components(ties)
    members = (ties.select(F.col("b").alias("node")).distinct().join(persons, "node", "left")
               .select("node", F.coalesce("root", "node").alias("person_id")))
    # Counted by a grouped aggregation, as one person may hold a large part of all ids.
    sizes = members.groupBy("person_id").agg(F.count("*").alias("person_members"))
    return members.join(sizes, "person_id").select(
        F.substring_index("node", ":", 1).alias("id_kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("id"), "person_id", "person_members")
