"""Edits of the job-title lookup from the logged title requests."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.components import connected_components
from rosterkit.operators.keys import assign_dense_ids
from rosterkit.operators.mutate import delete_matching, insert_ignore, next_id, reference_counts
from rosterkit.plans.model import MODEL_SQL
from rosterkit.session import materialize


def title_insert_batch(titles: DataFrame, requests: DataFrame) -> DataFrame:
    """Add every INSERT request's title that is new, in request order.

    Applying inserts one at a time and refusing present names gives the same
    table as skipping names present before or earlier in the batch, so both
    the one-by-one and the ignore-conflicts forms are this set operation.
    """
    inserts = requests.where(F.col("op") == "INSERT").select("request_id", "title_nm")
    return insert_ignore(titles, inserts, "title_nm", [F.col("request_id")], "title_id")


def title_delete(titles: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove titles named by DELETE requests, ignoring references."""
    return delete_matching(titles, "title_nm", requests.where(F.col("op") == "DELETE"), "title_nm")


def title_delete_restrict(titles: DataFrame, history: DataFrame, requests: DataFrame) -> DataFrame:
    """DELETE requests matching a title, with the history rows still using it."""
    used = reference_counts(titles, "title_id", history, "title_id")
    deletes = requests.where(F.col("op") == "DELETE").select("request_id", "title_nm")
    return deletes.join(used, "title_nm").select(
        "request_id", "title_id", "title_nm", F.col("referencing_rows").cast("long"),
        (F.col("referencing_rows") > 0).alias("refused"),
    )


def _replay(group: pd.DataFrame) -> pd.DataFrame:
    """Replay the requests about names that renames connect, in order.

    Rows without an ``op`` are titles held at the start. Returns one row per
    request with its outcome, and one per title left, without an outcome; a
    title that a request added names that request and the text it was added as.
    """
    held: dict[str, tuple] = {}  # name: (title_id, used, request that added it, text it was added as)
    done = []
    group = group.astype({"op": object, "title_nm": object, "new_title_nm": object})
    rows = [tuple(None if pd.isna(v) else v for v in row) for row in group.itertuples(index=False)]
    for request, op, name, new, title_id, used in sorted(rows, key=lambda r: (r[1] is not None, r[0], r[1] or "", r[2] or "")):
        if op is None:
            held[name] = (title_id, used, 0, None)
            continue
        if op == "INSERT":
            outcome = "refused" if name is None or name in held else "applied"
            if outcome == "applied":
                held[name] = (0, False, request, name)
        elif name not in held:
            outcome = "no_match"
        elif op == "UPDATE":
            outcome = "refused" if new is None or new in held else "applied"
            if outcome == "applied":
                held[new] = held.pop(name)
        else:
            outcome = "refused" if held[name][1] else "applied"
            if outcome == "applied":
                del held[name]
        done.append((request, op, name, outcome, 0, None))
    left = [(request, None, name, None, title_id, added) for name, (title_id, _, request, added) in held.items()]
    return pd.DataFrame(done + left, columns=["request_id", "op", "title_nm", "outcome", "title_id", "added_as"])


def replay_title_requests(
    titles: DataFrame, history: DataFrame | None, requests: DataFrame, ops: tuple[str, ...] = ("INSERT", "UPDATE", "DELETE"),
) -> tuple[DataFrame, DataFrame]:
    """Apply requests in request_id order, each all or nothing.

    A request can only affect a later one through a name that both mention or
    that renames connect. Names are grouped by that, every group is replayed in
    order on its own, and the accepted inserts are numbered afterwards.

    * INSERT adds the name with an id one above the highest ever issued;
      refused when NULL or present.
    * UPDATE renames the row holding ``title_nm``, keeping its id; refused
      when the new name is NULL or present; no match changes nothing.
    * DELETE removes the row; refused when a history row uses its id; no
      match changes nothing. Deleted ids are never reused.

    Returns (final titles, outcomes of (request_id, op, title_nm, outcome)).
    """
    log = requests.where(F.col("op").isin(*ops)).select(
        "request_id", "op", "title_nm", "new_title_nm", F.lit(0).alias("title_id"), F.lit(False).alias("used")
    )
    state = titles.withColumn("used", F.lit(False))
    if history is not None:
        refs = history.select("title_id").distinct().withColumn("used", F.lit(True))
        state = titles.join(refs, "title_id", "left").fillna(False, subset=["used"])
    held = state.select(
        F.lit(0).cast("long").alias("request_id"), F.lit(None).cast("string").alias("op"), "title_nm",
        F.lit(None).cast("string").alias("new_title_nm"), "title_id", "used",
    )
    renames = log.where("op = 'UPDATE' AND title_nm IS NOT NULL AND new_title_nm IS NOT NULL")
    linked = connected_components(renames.select(F.col("title_nm").alias("a"), F.col("new_title_nm").alias("b")))
    # Requests without a name affect no other; their number spreads them.
    group = F.coalesce("component_id", "title_nm", F.col("request_id").cast("string"))
    replayed = materialize(
        held.unionByName(log)
        .join(linked.withColumnRenamed("id", "title_nm"), "title_nm", "left")
        .groupBy(group.alias("names"))
        .applyInPandas(
            lambda g: _replay(g[["request_id", "op", "title_nm", "new_title_nm", "title_id", "used"]]),
            "request_id long, op string, title_nm string, outcome string, title_id int, added_as string",
        )
    )
    outcomes = replayed.where("outcome IS NOT NULL").select("request_id", "op", "title_nm", "outcome")
    accepted = outcomes.where("op = 'INSERT' AND outcome = 'applied'").select("request_id", F.col("title_nm").alias("added_as"))
    numbered = assign_dense_ids(
        accepted, [F.col("request_id"), F.col("added_as")], "new_id", start=next_id(titles, "title_id"), id_type="int"
    )
    final = replayed.where("outcome IS NULL").join(numbered, ["request_id", "added_as"], "left")
    return final.select(F.coalesce("new_id", "title_id").alias("title_id"), "title_nm"), outcomes


def apply_title_requests(titles: DataFrame, history: DataFrame, requests: DataFrame, out_root: str) -> DataFrame:
    """Replay every request, write the outcomes and the final table; return it."""
    final, outcomes = replay_title_requests(titles, history, requests)
    outcomes.write.parquet(f"{out_root}/outcomes")
    final.write.parquet(f"{out_root}/job_title")
    return titles.sparkSession.read.parquet(f"{out_root}/job_title")


def title_update(titles: DataFrame, requests: DataFrame) -> DataFrame:
    """Replay only the UPDATE requests, in order."""
    return replay_title_requests(titles, None, requests, ops=("UPDATE",))[0]


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).


TITLE_INSERT_SQL = MODEL_SQL + """
, fresh AS (
  SELECT title_nm, min(request_id) AS first_request FROM title_requests
  WHERE op = 'INSERT' AND title_nm IS NOT NULL AND title_nm NOT IN (SELECT title_nm FROM job_title)
  GROUP BY title_nm
)
SELECT title_id, title_nm FROM job_title
UNION ALL
SELECT CAST((SELECT coalesce(max(title_id), 0) FROM job_title) + row_number() OVER (ORDER BY first_request) AS INTEGER),
       title_nm
FROM fresh
"""

TITLE_DELETE_SQL = MODEL_SQL + """
SELECT title_id, title_nm FROM job_title
WHERE title_nm NOT IN (SELECT title_nm FROM title_requests WHERE op = 'DELETE' AND title_nm IS NOT NULL)
"""

TITLE_DELETE_RESTRICT_SQL = MODEL_SQL + """
SELECT r.request_id, t.title_id, t.title_nm,
       CAST((SELECT count(*) FROM employee_job_history h WHERE h.title_id = t.title_id) AS BIGINT) AS referencing_rows,
       (SELECT count(*) FROM employee_job_history h WHERE h.title_id = t.title_id) > 0 AS refused
FROM title_requests r JOIN job_title t ON t.title_nm = r.title_nm
WHERE r.op = 'DELETE'
"""
